-- printf, unlike round, works on the exact binary value.
WITH days AS (
    SELECT *, row_number() OVER (ORDER BY date) AS day_no
    FROM {{top_k_shares_daily}}
    JOIN (SELECT date, count(*) AS owners FROM {{owner_rewards_daily}} GROUP BY date) USING (date)
)
SELECT
    monday.date,
    printf('%.2f', avg(recent.top1))::DOUBLE AS top1_30d,
    printf('%.2f', avg(recent.top5))::DOUBLE AS top5_30d,
    printf('%.2f', avg(recent.top10))::DOUBLE AS top10_30d,
    monday.owners AS owners_daily,
    printf('%.2f', avg(recent.owners))::DOUBLE AS owners_30d
FROM days AS monday
JOIN days AS recent ON recent.day_no BETWEEN monday.day_no - 29 AND monday.day_no
WHERE dayname(monday.date) = 'Monday' AND monday.date >= DATE '2020-08-24'
GROUP BY monday.date, monday.owners
