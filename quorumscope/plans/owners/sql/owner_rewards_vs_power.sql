WITH days AS (
    SELECT
        date,
        owner_id,
        coalesce(sum(block_rewards_fil), 0) AS won,
        coalesce(sum(qa_power_gib), 0) AS power
    FROM {{attributed_rows}}
    GROUP BY ALL
),
with_totals AS (
    SELECT *, sum(won) OVER day AS total_won, sum(power) OVER day AS total_power
    FROM days
    WINDOW day AS (PARTITION BY date)
)
SELECT
    strftime(date, '%Y-%m') AS ym,
    owner_id,
    sum(won) AS rewards,
    sum(if(total_power > 0, total_won * power / total_power, 0)) AS expected_rewards,
    if(expected_rewards > 0, rewards / expected_rewards, NULL) AS ratio
FROM with_totals
GROUP BY ym, owner_id
