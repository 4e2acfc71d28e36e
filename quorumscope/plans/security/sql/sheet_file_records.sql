-- Cuts each file into cells with the separator after them; a line break ends a record.
WITH tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM (
        SELECT
            file_id,
            regexp_extract_all(
                ltrim(content, chr(65279)) || chr(10), '("([^"]|"")*")?[^,\r\n]*(,|\r\n|\r|\n)'
            ) AS tokens
        FROM sheet_files
    )
),
cells AS (
    SELECT
        *,
        regexp_replace(token, '(,|\r\n|\r|\n)$', '') AS raw,
        count(*) FILTER (token NOT LIKE '%,') OVER (
            PARTITION BY file_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
),
lines AS (
    SELECT
        file_id,
        row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
        list(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) ORDER BY position) AS cells
    FROM cells
    GROUP BY file_id, line
    HAVING count(*) > 1 OR max(raw) <> ''
),
headers AS (
    SELECT
        file_id,
        max(position) FILTER (title = 'stateTime') AS date_at,
        max(position) FILTER (title = 'Cost of the 33% attack (FIL)') AS cost_at,
        max(position) FILTER (title = 'Total FIL Locked (M FIL)') AS locked_at,
        max(position) FILTER (title = '33% attack ROI (TVL/Cost)') AS roi_at
    FROM (
        SELECT file_id, unnest(cells) AS title, generate_subscripts(cells, 1) AS position
        FROM lines
        WHERE record_no = 0
    )
    GROUP BY file_id
)
SELECT
    file_id,
    record_no,
    cells[date_at] AS state_time,
    cells[cost_at] AS cost_text,
    cells[locked_at] AS locked_text,
    cells[roi_at] AS roi_text
FROM lines
JOIN headers USING (file_id)
WHERE record_no > 0
