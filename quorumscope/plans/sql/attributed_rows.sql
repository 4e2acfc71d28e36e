-- Every dated provider-day row, once for each listing of its provider.
SELECT provider_days.*, providers.owner_id, providers.region_name
FROM provider_days
JOIN providers USING (storage_provider_id)
WHERE date IS NOT NULL
