SELECT date_trunc('month', date)::DATE AS month, owner_id, sum(block_rewards_fil) AS rewards
FROM {{attributed_rows}}
GROUP BY ALL
