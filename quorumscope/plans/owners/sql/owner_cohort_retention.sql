WITH earners AS (
    SELECT
        *,
        min(month) OVER (PARTITION BY owner_id) AS cohort,
        sum(rewards) OVER (PARTITION BY month) AS total
    FROM {{owner_rewards_monthly}}
    WHERE rewards > 0
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_ym,
    strftime(month, '%Y-%m') AS ym,
    cohort_owners,
    count(*) AS earning_owners,
    100 * sum(rewards) / max(total) AS reward_pct
FROM earners
JOIN (
    SELECT cohort, count(*) AS cohort_owners FROM earners WHERE month = cohort GROUP BY cohort
) USING (cohort)
GROUP BY ALL
