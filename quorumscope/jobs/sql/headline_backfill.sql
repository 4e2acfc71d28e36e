-- Every run sees all history again, which is slow but leaves nothing to trust.
WITH runs AS (SELECT DISTINCT date AS run FROM provider_days WHERE date IS NOT NULL),
winners AS (
    SELECT run, reward_updates.*
    FROM runs
    JOIN reward_updates ON date <= run AND issued_at <= run + INTERVAL 30 HOURS
    WHERE storage_provider_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, date, storage_provider_id ORDER BY issued_at DESC, update_id DESC
    ) = 1
),
known AS NOT MATERIALIZED (
    SELECT run, date, owner_id, block_rewards_fil
    FROM (
        SELECT run, date, storage_provider_id, block_rewards_fil
        FROM (SELECT * FROM runs JOIN provider_days ON date <= run)
        ANTI JOIN winners USING (run, date, storage_provider_id)
        UNION ALL
        SELECT run, date, storage_provider_id, block_rewards_fil
        FROM winners
        WHERE is_deleted IS NOT TRUE
    )
    JOIN providers USING (storage_provider_id)
),
dates AS (
    SELECT
        *,
        strftime(max(date) OVER per_run, '%Y-%m') AS ym,
        max(date) FILTER (dayname(date) = 'Monday' AND date >= '2020-08-24') OVER per_run AS monday
    FROM (SELECT DISTINCT run, date FROM known)
    WINDOW per_run AS (PARTITION BY run)
),
ranked AS (
    SELECT
        run,
        ym,
        row_number() OVER standing AS rnk,
        sum(sum(block_rewards_fil)) OVER standing AS running,
        sum(sum(block_rewards_fil)) OVER (PARTITION BY run) AS total
    FROM known
    JOIN (SELECT * FROM dates WHERE strftime(date, '%Y-%m') = ym) USING (run, date)
    GROUP BY run, ym, owner_id
    WINDOW standing AS (PARTITION BY run ORDER BY sum(block_rewards_fil) DESC NULLS LAST, owner_id)
),
coefficients AS (
    SELECT run, ym, min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk
    FROM ranked
    GROUP BY ALL
),
averaged AS (
    SELECT *
    FROM dates
    WHERE date <= monday
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY date DESC) <= 30
),
days AS (
    SELECT
        run, monday, date, sum(won) AS total, list_sort(list(won), 'DESC', 'NULLS LAST') AS ladder
    FROM (
        SELECT run, monday, date, owner_id, sum(block_rewards_fil) AS won
        FROM known
        JOIN averaged USING (run, date)
        GROUP BY ALL
    )
    GROUP BY ALL
),
shares AS (
    SELECT
        run,
        monday,
        printf('%.2f', avg(100 * list_sum(ladder[:5]) / total) FILTER (total > 0))::DOUBLE AS top5,
        printf('%.2f', avg(100 * list_sum(ladder[:10]) / total) FILTER (total > 0))::DOUBLE
            AS top10,
        max(len(ladder)) FILTER (date = monday) AS owners
    FROM days
    GROUP BY ALL
),
security AS (
    SELECT run, attack_cost_m AS atk_cost, tvl_m AS tvl, roi
    FROM runs
    JOIN {{attack_cost_estimate}} ON date <= run
    QUALIFY row_number() OVER (
        PARTITION BY run
        ORDER BY
            date DESC, tvl_m DESC NULLS LAST, attack_cost_m DESC NULLS LAST, roi DESC NULLS LAST
    ) = 1
)
SELECT run AS date, ym, nk, monday, top5, top10, owners, atk_cost, tvl, roi
FROM runs
LEFT JOIN coefficients USING (run)
LEFT JOIN shares USING (run)
LEFT JOIN security USING (run)
