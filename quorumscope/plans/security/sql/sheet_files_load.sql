WITH records AS {{sheet_file_records}}
SELECT file_id, record_no, date, attack_cost_m, tvl_m, roi
FROM {{judged_records}}
WHERE fault IS NULL AND dayname(date) = 'Thursday'
