WITH matched AS (
    SELECT
        strftime(date, '%Y-%m') AS ym,
        coalesce(block_rewards_fil, 0) AS reward,
        (
            SELECT count(*) FROM providers AS p WHERE p.storage_provider_id = d.storage_provider_id
        ) AS matches,
        (
            SELECT count(owner_id)
            FROM providers AS p
            WHERE p.storage_provider_id = d.storage_provider_id
        ) AS owned
    FROM provider_days AS d
    WHERE date IS NOT NULL
)
SELECT
    ym,
    sum(reward) AS reported,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    coalesce(sum(reward) FILTER (matches = 0), 0) AS unmatched,
    coalesce(sum(reward * (matches - 1)) FILTER (matches > 0), 0) AS duplicated,
    sum(reward * matches) AS attributed,
    sum(reward * (matches - owned)) AS ownerless
FROM matched
GROUP BY ym
