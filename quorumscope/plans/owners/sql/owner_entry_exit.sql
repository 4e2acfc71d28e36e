WITH owner_months AS {{owner_rewards_monthly}},
earners AS (SELECT month, owner_id FROM owner_months WHERE rewards > 0),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM owner_months
),
flagged AS (
    SELECT
        e.month,
        bool_or(other.month < e.month) AS earned_before,
        bool_or(other.month = e.month - INTERVAL 1 MONTH) AS earned_previous,
        bool_or(other.month = e.month + INTERVAL 1 MONTH) AS earns_next
    FROM earners AS e
    JOIN earners AS other ON other.owner_id IS NOT DISTINCT FROM e.owner_id
    GROUP BY e.month, e.owner_id
)
SELECT
    strftime(m.month, '%Y-%m') AS ym,
    count(*) FILTER (f.month = m.month) AS earning,
    count(*) FILTER (f.month = m.month AND NOT earned_before) AS entered,
    count(*) FILTER (f.month = m.month AND earned_previous) AS stayed,
    count(*) FILTER (f.month = m.month AND earned_before AND NOT earned_previous) AS returned,
    count(*) FILTER (f.month < m.month AND NOT earns_next) AS exited
FROM months AS m
LEFT JOIN flagged AS f ON f.month BETWEEN m.month - INTERVAL 1 MONTH AND m.month
GROUP BY m.month
