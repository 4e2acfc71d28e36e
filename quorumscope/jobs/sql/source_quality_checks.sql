SELECT
    'provider_days' AS source,
    unnest(
        ['null_date', 'null_id', 'null_reward', 'unmatched_id', 'repeated_key', 'absent_date']
    ) AS check_name,
    unnest([
        count(*) - count(date),
        count(*) - count(storage_provider_id),
        count(*) - count(block_rewards_fil),
        (
            SELECT count(storage_provider_id)
            FROM provider_days ANTI JOIN providers USING (storage_provider_id)
        ),
        count(date || storage_provider_id) - count(DISTINCT date || storage_provider_id),
        coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0)
    ]) AS failures,
    count(*) AS row_count
FROM provider_days
UNION ALL
SELECT
    'providers',
    unnest(['null_id', 'null_owner', 'repeated_key', 'disputed_owner']),
    unnest([
        count(*) - count(storage_provider_id),
        count(*) - count(owner_id),
        count(storage_provider_id) - count(DISTINCT storage_provider_id),
        (
            SELECT count(storage_provider_id)
            FROM (
                SELECT storage_provider_id
                FROM providers
                GROUP BY ALL
                HAVING count(DISTINCT owner_id) > 1
            )
        )
    ]),
    count(*)
FROM providers
UNION ALL
SELECT
    'network_days',
    unnest(['null_date', 'null_amount', 'zero_pledge', 'repeated_key', 'absent_date']),
    unnest([
        count(*) - count(date),
        count(*) FILTER (locked_fil IS NULL OR pledge_collateral_fil IS NULL),
        count(*) FILTER (pledge_collateral_fil = 0),
        count(date) - count(DISTINCT date),
        coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0)
    ]),
    count(*)
FROM network_days
