WITH holdings AS (
    SELECT strftime(date, '%Y-%m') AS ym, holder_kind, holder, sum(block_rewards_fil) AS rewards
    FROM (
        SELECT
            *,
            unnest(['provider', 'owner']) AS holder_kind,
            unnest([storage_provider_id, owner_id]) AS holder
        FROM {{attributed_rows}}
    )
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY ym, holder_kind) AS total
    FROM holdings
    WINDOW standing AS (PARTITION BY ym, holder_kind ORDER BY rewards DESC NULLS LAST, holder)
)
SELECT
    ym,
    holder_kind,
    count(*) AS holders,
    100 * sum(rewards) FILTER (total > 0 AND rnk <= 10) / max(total) AS top10,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33
FROM ranked
GROUP BY ym, holder_kind
