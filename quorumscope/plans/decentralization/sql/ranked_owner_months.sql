SELECT
    *,
    row_number() OVER standing AS rnk,
    sum(rewards) OVER standing AS running,
    sum(rewards) OVER (PARTITION BY month) AS total
FROM {{owner_rewards_monthly}}
WINDOW standing AS (PARTITION BY month ORDER BY rewards DESC NULLS LAST, owner_id NULLS LAST)
