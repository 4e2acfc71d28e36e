WITH sheet AS {{clean_cost_sheet}},
anchors AS (SELECT 0 AS file_id, * FROM sheet ORDER BY line_no DESC LIMIT 1)
SELECT date, attack_cost_m, tvl_m, roi, 'csv' AS method, 'sheet' AS origin, line_no
FROM sheet
UNION ALL
SELECT date, attack_cost_m, tvl_m, roi, 'csv', 'extension', NULL
FROM {{extended_anchors}}
