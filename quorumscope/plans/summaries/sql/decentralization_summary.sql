WITH months AS {{nakamoto_monthly}},
mondays AS {{reward_concentration}}
SELECT
    (SELECT nk33 FROM months ORDER BY ym DESC LIMIT 1) AS nk,
    (SELECT max(nk33) FROM months) AS nk_peak,
    (SELECT ym FROM months WHERE nk33 IS NOT NULL ORDER BY nk33 DESC, ym LIMIT 1) AS nk_peak_date,
    (
        SELECT printf('-%.0f%%', 100 * (1 - last(nk33 ORDER BY ym) / max(nk33))) FROM months
    ) AS nk_decline,
    (SELECT top5_30d FROM mondays ORDER BY date DESC LIMIT 1) AS top5,
    (SELECT top10_30d FROM mondays ORDER BY date DESC LIMIT 1) AS top10,
    (SELECT owners_daily FROM mondays ORDER BY date DESC LIMIT 1) AS owners,
    (SELECT max(owners_daily) FROM mondays) AS owners_peak,
    (SELECT date FROM mondays ORDER BY owners_daily DESC, date LIMIT 1) AS owners_peak_date
