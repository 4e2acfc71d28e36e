WITH mapping AS {{transferred_providers}},
restated AS (
    SELECT date, owner_id, sum(block_rewards_fil) AS rewards
    FROM {{merge_reward_updates}}
    JOIN mapping USING (storage_provider_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(earlier.date, restated.date) AS date,
    coalesce(earlier.owner_id, restated.owner_id) AS owner_id,
    earlier.rewards AS rewards_before,
    restated.rewards AS rewards_after,
    CASE
        WHEN earlier.date IS NULL THEN 'added'
        WHEN restated.date IS NULL THEN 'removed'
        ELSE 'kept'
    END AS status
FROM {{owner_rewards_daily}} AS earlier
FULL JOIN restated
    ON earlier.date = restated.date AND earlier.owner_id IS NOT DISTINCT FROM restated.owner_id
