SELECT
    owner_id,
    count(*) AS months,
    min(ym) AS first_ym,
    max(ym) AS latest_ym,
    last(rewards ORDER BY ym) AS latest,
    max(rewards) AS peak,
    first(ym ORDER BY rewards DESC, ym) FILTER (rewards IS NOT NULL) AS peak_ym,
    if(peak > 0, printf('%.0f', 100 * (1 - latest / peak)), NULL)::BIGINT AS decline_pct
FROM (SELECT *, strftime(month, '%Y-%m') AS ym FROM {{owner_rewards_monthly}})
GROUP BY owner_id
