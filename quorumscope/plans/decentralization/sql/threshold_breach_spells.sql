WITH samples AS (
    SELECT
        *,
        CASE
            WHEN share < 33 THEN 'below'
            WHEN share >= 33 THEN 'at/above'
            ELSE 'unknown'
        END AS status
    FROM (
        SELECT
            date,
            unnest(['top1_30d', 'top5_30d', 'top10_30d']) AS measure,
            unnest([top1_30d, top5_30d, top10_30d]) AS share
        FROM {{reward_concentration}}
    )
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY measure ORDER BY date)
            - row_number() OVER (PARTITION BY measure, status ORDER BY date) AS island
    FROM samples
)
SELECT
    measure,
    min(date) AS first_date,
    max(date) AS last_date,
    status,
    count(*) AS samples,
    max(share) AS peak,
    max(date) = (SELECT max(date) FROM samples) AS is_current
FROM islands
GROUP BY measure, status, island
