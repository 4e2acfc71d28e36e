WITH months AS (
    SELECT
        strftime(date, '%Y-%m') AS ym,
        max(date) AS closed_on,
        lag(max(date)) OVER (ORDER BY max(date)) AS opened_on
    FROM provider_days
    WHERE date IS NOT NULL
    GROUP BY ym
),
holdings AS (
    SELECT date, storage_provider_id, owner_id, coalesce(sum(qa_power_gib), 0) AS power
    FROM provider_days
    JOIN {{ownership_history}} USING (storage_provider_id)
    WHERE date IN (SELECT closed_on FROM months)
        AND (valid_from IS NULL OR valid_from <= date)
        AND (valid_to IS NULL OR date < valid_to)
    GROUP BY ALL
),
ends AS (
    SELECT
        ym,
        storage_provider_id,
        owner_id,
        max(power) FILTER (date = opened_on) AS opening,
        max(power) FILTER (date = closed_on) AS closing
    FROM holdings
    JOIN months ON date IN (opened_on, closed_on)
    GROUP BY ALL
),
moves AS (
    SELECT
        *,
        CASE
            WHEN opening IS NULL THEN if(count(opening) OVER anyone > 0, 'bought', 'started')
            WHEN closing IS NULL THEN if(count(closing) OVER anyone > 0, 'sold', 'stopped')
        END AS move
    FROM ends
    WINDOW anyone AS (PARTITION BY ym, storage_provider_id)
)
SELECT
    ym,
    owner_id,
    coalesce(sum(opening), 0)::BIGINT AS opening_gib,
    coalesce(sum(closing) FILTER (move = 'bought'), 0)::BIGINT AS bought_gib,
    coalesce(sum(opening) FILTER (move = 'sold'), 0)::BIGINT AS sold_gib,
    coalesce(sum(closing) FILTER (move = 'started'), 0)::BIGINT AS started_gib,
    coalesce(sum(opening) FILTER (move = 'stopped'), 0)::BIGINT AS stopped_gib,
    coalesce(sum(closing - opening), 0)::BIGINT AS resized_gib,
    coalesce(sum(closing), 0)::BIGINT AS closing_gib
FROM moves
GROUP BY ym, owner_id
