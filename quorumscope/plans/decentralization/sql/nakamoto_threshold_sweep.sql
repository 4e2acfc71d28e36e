WITH holdings AS (
    SELECT grain, date_trunc(grain, date)::DATE AS period, owner_id, sum(rewards) AS rewards
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM {{owner_rewards_daily}})
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY grain, period) AS total
    FROM holdings
    WINDOW standing AS (PARTITION BY grain, period ORDER BY rewards DESC NULLS LAST, owner_id)
)
SELECT
    grain,
    period,
    threshold,
    min(rnk) FILTER (total > 0 AND 100 * running >= threshold * total) AS nk,
    count(*) AS owners
FROM (SELECT *, unnest([33, 51, 67]) AS threshold FROM ranked)
GROUP BY grain, period, threshold
