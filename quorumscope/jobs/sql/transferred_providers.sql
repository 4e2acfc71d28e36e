WITH transferred AS (SELECT * FROM {{merge_owner_changes}} WHERE change_id IS NOT NULL)
SELECT storage_provider_id, owner_id FROM transferred
UNION ALL
SELECT storage_provider_id, owner_id
FROM main.providers
ANTI JOIN transferred USING (storage_provider_id)
