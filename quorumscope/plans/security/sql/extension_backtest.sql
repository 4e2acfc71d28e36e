WITH sheet_rows AS {{sheet_files_load}},
errors AS (
    SELECT
        file_id,
        ((target.date - anchor.date) // 7)::INTEGER AS weeks_ahead,
        printf(
            '%.2f', anchor.attack_cost_m * if(anchor.tvl_m = 0, 1, target.tvl_m / anchor.tvl_m)
        )::DOUBLE
            - target.attack_cost_m AS miss
    FROM sheet_rows AS anchor
    JOIN sheet_rows AS target USING (file_id)
    WHERE target.date > anchor.date
)
SELECT
    weeks_ahead,
    count(*) AS cases,
    count(DISTINCT file_id) AS files,
    count(*) FILTER (miss > 0) AS too_high,
    count(*) FILTER (miss < 0) AS too_low,
    avg(abs(miss)) AS mean_abs_error,
    max(abs(miss)) AS max_abs_error
FROM errors
GROUP BY weeks_ahead
