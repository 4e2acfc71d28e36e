WITH thursdays AS (
    SELECT unnest(
        generate_series(DATE '2020-10-01', max(activated_on), INTERVAL 7 DAY)
    )::DATE AS date
    FROM sector_pledges
)
SELECT
    date,
    count(activated_on) AS live_sectors,
    coalesce(sum(initial_pledge_fil), 0) AS pledge_fil,
    coalesce(sum(initial_pledge_fil) FILTER (expires_on <= date + 180), 0) AS expiring_fil,
    pledge_fil * (33 / 67) AS attack_cost_fil,
    (pledge_fil - expiring_fil) * (33 / 67) AS runoff_cost_fil
FROM thursdays
LEFT JOIN sector_pledges ON activated_on <= date AND date < coalesce(expires_on, 'infinity')
GROUP BY date
