WITH anchors AS (
    SELECT *
    FROM {{sheet_files_load}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id)
)
SELECT * FROM {{extended_anchors}}
