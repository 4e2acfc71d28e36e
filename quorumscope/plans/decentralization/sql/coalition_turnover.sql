WITH ranked AS (SELECT * FROM {{ranked_owner_months}} WHERE total > 0),
members AS (
    SELECT month, owner_id
    FROM ranked
    QUALIFY rnk <= min(rnk) FILTER (100 * running >= 33 * total) OVER (PARTITION BY month)
),
incumbents AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, owner_id FROM members),
months AS (
    SELECT
        r.month,
        count(m.month) AS members,
        count(m.month) FILTER (i.month IS NOT NULL) AS stayed,
        100 * coalesce(sum(r.rewards) FILTER (i.month IS NOT NULL), 0) / max(r.total) AS kept_pct
    FROM ranked AS r
    LEFT JOIN members AS m ON m.month = r.month AND m.owner_id IS NOT DISTINCT FROM r.owner_id
    LEFT JOIN incumbents AS i ON i.month = r.month AND i.owner_id IS NOT DISTINCT FROM r.owner_id
    GROUP BY r.month
)
SELECT
    strftime(month, '%Y-%m') AS ym,
    members,
    stayed,
    members - stayed AS joined,
    coalesce(members_before, 0) - stayed AS departed,
    if(members_before > 0, kept_pct, NULL) AS incumbent_pct
FROM months
LEFT JOIN (SELECT month, count(*) AS members_before FROM incumbents GROUP BY month) USING (month)
