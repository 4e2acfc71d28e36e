SELECT date, owner_id, sum(block_rewards_fil) AS rewards
FROM {{attributed_rows}}
GROUP BY ALL
