WITH parties AS (
    SELECT month, cluster_id, count(*) AS members, sum(rewards) AS rewards
    FROM {{owner_rewards_monthly}}
    LEFT JOIN {{owner_control_clusters}} USING (owner_id)
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY month) AS total
    FROM parties
    WINDOW standing AS (PARTITION BY month ORDER BY rewards DESC NULLS LAST, cluster_id)
)
SELECT
    strftime(month, '%Y-%m') AS ym,
    sum(members)::BIGINT AS owners,
    count(*) AS parties,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33,
    max(100 * rewards / total) FILTER (total > 0) AS top1
FROM ranked
GROUP BY month
