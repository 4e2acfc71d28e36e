WITH latest AS (
    SELECT *
    FROM {{sheet_files_load}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, date)
),
spread AS (
    SELECT
        date,
        count(*) AS files,
        min(attack_cost_m) AS min_cost_m,
        median(attack_cost_m) AS median_cost_m,
        max(attack_cost_m) AS max_cost_m
    FROM latest
    GROUP BY date
),
estimates AS (
    SELECT date, max(attack_cost_m) AS estimate_m FROM {{attack_cost_estimate}} GROUP BY date
)
SELECT
    date,
    coalesce(files, 0) AS sheets,
    min_cost_m,
    median_cost_m,
    max_cost_m,
    estimate_m,
    estimate_m / nullif(median_cost_m, 0) AS ratio
FROM spread
FULL JOIN estimates USING (date)
