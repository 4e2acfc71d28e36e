-- Parses the four text cells of `records`, which the including definition provides.
WITH stripped AS (
    SELECT
        * EXCLUDE (state_time, cost_text, locked_text, roi_text),
        regexp_replace(
            coalesce(COLUMNS('^(state_time|cost_text|locked_text|roi_text)$'), ''),
            '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'
        ) AS '\1'
    FROM records
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(state_time, '\d{4}-\d\d-\d\d') AND state_time >= '0001'
            THEN try_cast(state_time AS DATE)
        END AS date,
        [
            CASE
                WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(digits AS DOUBLE))
                THEN try_cast(digits AS DOUBLE)
            END
            FOR digits IN [replace(cell, ',', '') FOR cell IN [cost_text, locked_text, roi_text]]
        ] AS numbers
    FROM stripped
)
SELECT
    *,
    printf('%.2f', numbers[1] / 1e6)::DOUBLE AS attack_cost_m,
    printf('%.2f', abs(numbers[2]))::DOUBLE AS tvl_m,
    printf('%.2f', numbers[3])::DOUBLE AS roi,
    CASE
        WHEN state_time = '' THEN ['no_date', state_time]
        WHEN cost_text IN ('', '#DIV/0!') THEN ['no_cost', cost_text]
        WHEN numbers[1] IS NULL THEN ['bad_cost', cost_text]
        WHEN numbers[2] IS NULL THEN ['bad_locked', locked_text]
        WHEN numbers[3] IS NULL AND roi_text NOT IN ('', '#DIV/0!') THEN ['bad_roi', roi_text]
        WHEN date IS NULL THEN ['bad_date', state_time]
    END AS fault
FROM parsed
