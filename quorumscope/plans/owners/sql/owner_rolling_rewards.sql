SELECT
    owner_id,
    date,
    (count(*) OVER recent)::INTEGER AS frame_rows,
    avg(rewards) OVER recent AS rewards_30d,
    avg(if(total > 0, 100 * rewards / total, NULL)) OVER recent AS pct_30d
FROM (SELECT *, sum(rewards) OVER (PARTITION BY date) AS total FROM {{owner_rewards_daily}})
WINDOW recent AS (PARTITION BY owner_id ORDER BY date ROWS 29 PRECEDING)
