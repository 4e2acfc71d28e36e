WITH holdings AS (
    SELECT date, owner_id, coalesce(sum(qa_power_gib), 0) AS power
    FROM {{attributed_rows}}
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(power) OVER standing AS running,
        sum(power) OVER (PARTITION BY date) AS total
    FROM holdings
    WINDOW standing AS (PARTITION BY date ORDER BY power DESC, owner_id)
)
SELECT
    date,
    max(total)::BIGINT AS total_power_gib,
    count(*) FILTER (power > 0) AS owners_with_power,
    100 * sum(power) FILTER (total > 0 AND rnk <= 1) / max(total) AS top1,
    100 * sum(power) FILTER (total > 0 AND rnk <= 5) / max(total) AS top5,
    100 * sum(power) FILTER (total > 0 AND rnk <= 10) / max(total) AS top10,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33
FROM ranked
GROUP BY date
