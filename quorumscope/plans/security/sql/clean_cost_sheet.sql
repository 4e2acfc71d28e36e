WITH records AS (SELECT * FROM cost_sheet)
SELECT line_no, date, attack_cost_m, tvl_m, roi
FROM {{judged_records}}
WHERE fault IS NULL AND dayname(date) = 'Thursday'
