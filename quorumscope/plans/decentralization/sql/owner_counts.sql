WITH by_period AS (
    SELECT *, date_trunc(grain, date)::DATE AS period
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {{attributed_rows}})
),
owners AS (
    SELECT grain, period, count(*) AS owners, count(*) FILTER (rewards > 0) AS earning_owners
    FROM (
        SELECT grain, period, owner_id, sum(block_rewards_fil) AS rewards
        FROM by_period
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT *
FROM owners
JOIN (
    SELECT grain, period, count(DISTINCT storage_provider_id) AS provider_ids
    FROM by_period
    GROUP BY ALL
) USING (grain, period)
