WITH winners AS (
    SELECT *
    FROM reward_updates
    WHERE date IS NOT NULL AND storage_provider_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, storage_provider_id ORDER BY issued_at DESC, update_id DESC
    ) = 1
)
SELECT date, storage_provider_id, block_rewards_fil, NULL::BIGINT AS update_id
FROM main.provider_days
ANTI JOIN winners USING (date, storage_provider_id)
UNION ALL
SELECT date, storage_provider_id, block_rewards_fil, update_id
FROM winners
WHERE is_deleted IS NOT TRUE
