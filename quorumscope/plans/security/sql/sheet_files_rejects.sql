WITH records AS {{sheet_file_records}}
SELECT file_id, record_no, fault[1] AS reason, fault[2] AS cell_text
FROM {{judged_records}}
WHERE fault IS NOT NULL
