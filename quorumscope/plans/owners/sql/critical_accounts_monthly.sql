-- Decimal sums do not depend on the order of adding, so equal reaches tie.
WITH RECURSIVE links AS (
    SELECT DISTINCT storage_provider_id, account
    FROM providers, unnest([owner_id, worker_id] || coalesce(control_ids, [])) AS named(account)
    WHERE account IS NOT NULL
),
earned AS (
    SELECT
        strftime(date, '%Y-%m') AS ym,
        storage_provider_id,
        sum(block_rewards_fil)::DECIMAL(38, 15) AS rewards
    FROM provider_days
    SEMI JOIN links USING (storage_provider_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
    HAVING sum(block_rewards_fil) > 0
),
picks AS (
    SELECT ym, sum(rewards) AS total, []::VARCHAR[] AS taken, 0::DECIMAL(38, 15) AS reached
    FROM earned
    GROUP BY ym
    UNION ALL
    SELECT ym, total, list_append(taken, account), reached + sum(rewards)
    FROM picks
    JOIN earned USING (ym)
    JOIN (SELECT storage_provider_id, list(account) AS accounts FROM links GROUP BY ALL)
        USING (storage_provider_id)
    JOIN links USING (storage_provider_id)
    WHERE 100 * reached < 33 * total AND NOT list_has_any(accounts, taken)
    GROUP BY ym, total, taken, reached, account
    QUALIFY row_number() OVER (PARTITION BY ym ORDER BY sum(rewards) DESC, account) = 1
)
SELECT
    ym,
    total::DOUBLE AS total_rewards,
    count(*) AS accounts,
    list_sort(arg_max(taken, reached)) AS account_ids,
    100 * max(reached)::DOUBLE / total::DOUBLE AS reached_pct,
    any_value(taken[1]) AS top_account,
    100 * min(reached)::DOUBLE / total::DOUBLE AS top_pct
FROM picks
WHERE reached > 0
GROUP BY ym, total
