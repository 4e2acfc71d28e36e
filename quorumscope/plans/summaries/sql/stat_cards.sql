WITH d AS {{decentralization_summary}},
s AS (SELECT * FROM {{security_summary}} WHERE method = 'approx')
SELECT
    'nk' AS card,
    nk::VARCHAR AS headline,
    format('Peak: {} ({})', nk_peak, nk_peak_date) AS caption,
    NULL::BOOLEAN AS is_below
FROM d
UNION ALL
SELECT
    'top5',
    printf('%.1f%%', top5),
    CASE WHEN top5 < 33 THEN 'below' WHEN top5 >= 33 THEN 'above' END || ' 33% threshold',
    top5 < 33
FROM d
UNION ALL
SELECT
    'top10',
    printf('%.1f%%', top10),
    CASE WHEN top10 < 33 THEN 'below' WHEN top10 >= 33 THEN 'at/above' END || ' 33% threshold',
    top10 < 33
FROM d
UNION ALL
SELECT
    'owners',
    format('{:,}', owners),
    format('Peak: {:,} ({})', owners_peak, strftime(owners_peak_date, '%Y-%m')),
    NULL
FROM d
UNION ALL
SELECT 'nk_decline', nk_decline, 'from peak to latest', NULL FROM d
UNION ALL
SELECT
    'atk_cost',
    printf('%.1fM', atk_cost),
    printf('Peak: %.1fM (%s)', atk_cost_peak, strftime(atk_cost_peak_date, '%Y-%m')),
    NULL
FROM s
UNION ALL
SELECT
    'tvl',
    printf('%.1fM', tvl),
    printf('Peak: %.1fM (%s)', tvl_peak, strftime(tvl_peak_date, '%Y-%m')),
    NULL
FROM s
UNION ALL
SELECT
    'roi',
    printf('%.2f', roi),
    printf('Peak: %.2f (%s)', roi_peak, strftime(roi_peak_date, '%Y-%m')),
    NULL
FROM s
