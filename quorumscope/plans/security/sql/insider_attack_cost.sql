WITH thursdays AS (
    SELECT date, sum(pledge) AS total_fil, list(pledge ORDER BY pledge DESC) AS ladder
    FROM (
        SELECT date, owner_id, coalesce(sum(pledge_fil), 0) AS pledge
        FROM {{attributed_rows}}
        GROUP BY ALL
    )
    WHERE dayname(date) = 'Thursday' AND date >= DATE '2020-10-01'
    GROUP BY date
)
SELECT
    date,
    k,
    total_fil,
    if(k = 0, 0, list_sum(ladder[:k])) AS held_fil,
    greatest(0, (33 * total_fil - 100 * held_fil) / 67) AS extra_fil
FROM (SELECT *, unnest([0, 1, 5, 10]) AS k FROM thursdays)
