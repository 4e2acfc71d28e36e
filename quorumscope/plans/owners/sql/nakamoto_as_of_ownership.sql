WITH holdings AS (
    SELECT strftime(date, '%Y-%m') AS ym, owner_id, sum(block_rewards_fil) AS rewards
    FROM provider_days
    JOIN {{ownership_history}} USING (storage_provider_id)
    WHERE coalesce(valid_from, '-infinity') <= date AND date < coalesce(valid_to, 'infinity')
    GROUP BY ALL
),
ranked AS (
    SELECT
        ym,
        row_number() OVER standing AS rnk,
        sum(rewards) OVER standing AS running,
        sum(rewards) OVER (PARTITION BY ym) AS total
    FROM holdings
    WINDOW standing AS (PARTITION BY ym ORDER BY rewards DESC NULLS LAST, owner_id)
)
SELECT
    ym,
    count(*) AS owners,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33,
    max(snapshot.owners) AS owners_snapshot,
    max(snapshot.nk33) AS nk33_snapshot
FROM ranked
LEFT JOIN {{nakamoto_monthly}} AS snapshot USING (ym)
GROUP BY ym
