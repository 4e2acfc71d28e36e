WITH thursdays AS (
    SELECT * FROM network_days WHERE dayname(date) = 'Thursday' AND date >= DATE '2020-10-01'
),
medians AS (
    SELECT
        date,
        count(*) AS counted,
        median(initial_pledge_fil * 32 / qa_power_gib) AS median_pledge
    FROM (SELECT DISTINCT date FROM thursdays)
    JOIN sector_pledges ON activated_on <= date
    WHERE initial_pledge_fil IS NOT NULL AND qa_power_gib > 0
    GROUP BY date
)
SELECT
    date,
    coalesce(counted, 0) AS sectors,
    median_pledge,
    qa_power_gib / 32 * (33 / 67) * median_pledge / 1e6 AS attack_cost_m,
    locked_fil / 1e6 AS tvl_m,
    tvl_m / nullif(attack_cost_m, 0) AS roi
FROM thursdays
LEFT JOIN medians USING (date)
