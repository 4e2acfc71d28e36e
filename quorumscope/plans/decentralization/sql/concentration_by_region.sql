WITH holdings AS (
    SELECT
        strftime(date, '%Y-%m') AS ym,
        coalesce(nullif(lower(trim(region_name, ' ')), ''), 'unknown') AS region,
        owner_id,
        coalesce(sum(block_rewards_fil), 0) AS rewards
    FROM {{attributed_rows}}
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY ym, region) AS total,
        sum(rewards) OVER (PARTITION BY ym) AS network_total
    FROM holdings
    WINDOW standing AS (PARTITION BY ym, region ORDER BY rewards DESC, owner_id)
)
SELECT
    ym,
    region AS region_name,
    max(total) AS rewards,
    max(100 * total / network_total) FILTER (network_total > 0) AS region_pct,
    count(*) AS owners,
    max(100 * rewards / total) FILTER (total > 0) AS top1,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33
FROM ranked
GROUP BY ym, region
