WITH changes AS (
    SELECT DISTINCT *
    FROM owner_changes
    WHERE storage_provider_id IS NOT NULL AND effective_on IS NOT NULL
),
starts AS (
    SELECT
        storage_provider_id,
        first(old_owner_id ORDER BY effective_on, change_id) AS owner_id,
        NULL::DATE AS valid_from
    FROM changes
    GROUP BY storage_provider_id
    UNION ALL
    SELECT storage_provider_id, last(new_owner_id ORDER BY change_id), effective_on
    FROM changes
    GROUP BY storage_provider_id, effective_on
),
handovers AS (
    SELECT *
    FROM starts
    QUALIFY valid_from IS NULL OR owner_id IS DISTINCT FROM lag(owner_id) OVER (
        PARTITION BY storage_provider_id ORDER BY valid_from NULLS FIRST
    )
)
SELECT
    *,
    lead(valid_from) OVER (
        PARTITION BY storage_provider_id ORDER BY valid_from NULLS FIRST
    ) AS valid_to
FROM handovers
UNION ALL
SELECT DISTINCT storage_provider_id, owner_id, NULL, NULL
FROM providers
ANTI JOIN changes USING (storage_provider_id)
WHERE storage_provider_id IS NOT NULL
