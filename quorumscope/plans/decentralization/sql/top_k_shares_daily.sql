WITH days AS (
    SELECT
        date,
        sum(rewards) AS total_rewards,
        list(rewards ORDER BY rewards DESC NULLS LAST) AS ladder
    FROM {{owner_rewards_daily}}
    GROUP BY date
)
SELECT
    date,
    total_rewards,
    if(total_rewards > 0, 100 * list_sum(ladder[:1]) / total_rewards, NULL) AS top1,
    if(total_rewards > 0, 100 * list_sum(ladder[:5]) / total_rewards, NULL) AS top5,
    if(total_rewards > 0, 100 * list_sum(ladder[:10]) / total_rewards, NULL) AS top10
FROM days
