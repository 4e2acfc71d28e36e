WITH numbered AS (
    SELECT storage_provider_id, date, dense_rank() OVER (ORDER BY date) AS day_no
    FROM provider_days
    WHERE date IS NOT NULL AND storage_provider_id IS NOT NULL
),
gaps AS (
    SELECT
        *,
        greatest(
            day_no - lag(day_no) OVER (PARTITION BY storage_provider_id ORDER BY date) - 1, 0
        ) AS gap
    FROM numbered
)
SELECT
    storage_provider_id,
    count(*) AS row_count,
    count(DISTINCT date) AS days_present,
    min(date) AS first_date,
    max(date) AS last_date,
    sum(gap)::BIGINT AS days_missing,
    max(gap) AS longest_gap
FROM gaps
GROUP BY storage_provider_id
