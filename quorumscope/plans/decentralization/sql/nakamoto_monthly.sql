SELECT
    strftime(month, '%Y-%m') AS ym,
    min(rnk) FILTER (total > 0 AND 100 * running >= 33 * total) AS nk33,
    count(*) AS owners
FROM {{ranked_owner_months}}
GROUP BY month
