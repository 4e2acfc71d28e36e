WITH elements AS (
    SELECT
        row_number() OVER (ORDER BY date) AS position,
        ['decDates', 'top1', 'top5', 'top10', 'ownersDaily', 'owners30d'] AS names,
        json_array(date, top1_30d, top5_30d, top10_30d, owners_daily, owners_30d) AS cells
    FROM {{reward_concentration}}
    UNION ALL
    SELECT
        row_number() OVER (ORDER BY ym),
        ['nkMonths', 'nk33', 'nkOwners'],
        json_array(ym, nk33, owners)
    FROM {{nakamoto_monthly}}
    UNION ALL
    SELECT
        position,
        ['atkDates', 'attack_cost_fil', 'tvl_fil', 'roi_fil'],
        json_array(date, attack_cost_m, tvl_m, roi)
    FROM {{security_rows_in_order}}
    WHERE method = 'approx'
),
all_names AS (
    SELECT unnest([
        'decDates', 'top1', 'top5', 'top10', 'ownersDaily', 'owners30d',
        'nkMonths', 'nk33', 'nkOwners',
        'atkDates', 'attack_cost_fil', 'tvl_fil', 'roi_fil'
    ]) AS name
)
SELECT
    name,
    count(position) AS points,
    concat('[', string_agg(element, ', ' ORDER BY position), ']') AS json_text
FROM all_names
LEFT JOIN (
    SELECT position, unnest(names) AS name, unnest(cells -> '$[*]')::VARCHAR AS element
    FROM elements
) USING (name)
GROUP BY name
