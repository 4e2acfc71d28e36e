WITH owner_months AS {{owner_rewards_monthly}},
shares AS (
    SELECT
        month,
        rewards / sum(rewards) OVER (PARTITION BY month) AS s,
        row_number() OVER (PARTITION BY month ORDER BY rewards) AS i,
        count(*) OVER (PARTITION BY month) AS n
    FROM owner_months
    WHERE rewards > 0
)
SELECT
    strftime(month, '%Y-%m') AS ym,
    count(s) AS earning_owners,
    sum(s * s) AS hhi,
    sum((2 * i - n - 1) * s / n) AS gini,
    -sum(s * log2(s)) AS entropy_bits
FROM (SELECT DISTINCT month FROM owner_months)
LEFT JOIN shares USING (month)
GROUP BY month
