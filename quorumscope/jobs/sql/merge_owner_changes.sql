WITH latest AS (
    SELECT *
    FROM owner_changes
    WHERE storage_provider_id IS NOT NULL AND effective_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY storage_provider_id ORDER BY effective_on DESC, change_id DESC
    ) = 1
)
SELECT
    latest.storage_provider_id,
    new_owner_id AS owner_id,
    change_id,
    CASE
        WHEN count(providers.storage_provider_id) = 0 THEN 'inserted'
        WHEN bool_and(providers.owner_id IS NOT DISTINCT FROM new_owner_id) THEN 'confirmed'
        ELSE 'updated'
    END AS action
FROM latest
LEFT JOIN providers ON providers.storage_provider_id = latest.storage_provider_id
GROUP BY latest.storage_provider_id, new_owner_id, change_id
UNION ALL
SELECT DISTINCT storage_provider_id, owner_id, NULL, 'kept'
FROM providers
ANTI JOIN latest USING (storage_provider_id)
WHERE storage_provider_id IS NOT NULL
