WITH leaders AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY date)
            - row_number() OVER (PARTITION BY owner_id ORDER BY date) AS island
    FROM {{top_owners_daily}}
    WHERE rewards > 0
),
measured AS (SELECT *, count(*) OVER (PARTITION BY owner_id, island) AS streak FROM leaders)
SELECT
    owner_id,
    count(*) FILTER (rnk <= 1) AS days_top1,
    count(*) FILTER (rnk <= 5) AS days_top5,
    count(*) AS days_top10,
    min(date) AS first_date,
    max(date) AS last_date,
    max(streak) AS longest_streak,
    first(date ORDER BY streak DESC, date) AS streak_start
FROM measured
GROUP BY owner_id
