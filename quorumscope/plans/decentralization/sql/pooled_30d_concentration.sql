WITH owner_days AS {{owner_rewards_daily}},
mondays AS (
    SELECT DISTINCT date
    FROM owner_days
    WHERE dayname(date) = 'Monday' AND date >= DATE '2020-08-24'
),
pooled AS (
    SELECT mondays.date, owner_id, coalesce(sum(rewards), 0) AS rewards
    FROM mondays
    JOIN owner_days ON owner_days.date BETWEEN mondays.date - 29 AND mondays.date
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY date) AS total
    FROM pooled
    WINDOW standing AS (PARTITION BY date ORDER BY rewards DESC, owner_id)
)
SELECT
    date,
    count(*) AS owners,
    100 * sum(rewards) FILTER (total > 0 AND rnk <= 1) / max(total) AS top1,
    100 * sum(rewards) FILTER (total > 0 AND rnk <= 5) / max(total) AS top5,
    100 * sum(rewards) FILTER (total > 0 AND rnk <= 10) / max(total) AS top10,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33
FROM ranked
GROUP BY date
