SELECT date, rnk, owner_id, rewards, if(total > 0, 100 * rewards / total, NULL) AS pct
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY date ORDER BY rewards DESC NULLS LAST, owner_id NULLS LAST
        )::INTEGER AS rnk,
        sum(rewards) OVER (PARTITION BY date) AS total
    FROM {{owner_rewards_daily}}
)
WHERE rnk <= 10
