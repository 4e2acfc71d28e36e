SELECT
    *,
    row_number() OVER (
        PARTITION BY method
        ORDER BY line_no NULLS LAST, date, tvl_m NULLS FIRST,
        attack_cost_m NULLS FIRST, roi NULLS FIRST
    ) AS position
FROM (
    SELECT * FROM {{attack_cost_estimate}}
    UNION ALL BY NAME
    SELECT * FROM {{consensus_security_with_sheet}}
)
