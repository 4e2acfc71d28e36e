SELECT
    strftime(month, '%Y-%m') AS ym,
    owner_id,
    rewards,
    rnk,
    if(total > 0, 100 * rewards / total, NULL) AS pct,
    if(total > 0, 100 * running / total, NULL) AS cum_pct,
    count(*) OVER (PARTITION BY month) AS owners
FROM {{ranked_owner_months}}
