SELECT
    method,
    last(s.attack_cost_m ORDER BY position) AS atk_cost,
    max(s.attack_cost_m) AS atk_cost_peak,
    first(date ORDER BY s.attack_cost_m DESC, position)
        FILTER (s.attack_cost_m IS NOT NULL) AS atk_cost_peak_date,
    last(s.tvl_m ORDER BY position) AS tvl,
    max(s.tvl_m) AS tvl_peak,
    first(date ORDER BY s.tvl_m DESC, position) FILTER (s.tvl_m IS NOT NULL) AS tvl_peak_date,
    last(s.roi ORDER BY position) AS roi,
    max(s.roi) AS roi_peak,
    first(date ORDER BY s.roi DESC, position) FILTER (s.roi IS NOT NULL) AS roi_peak_date
FROM (SELECT unnest(['approx', 'csv']) AS method)
LEFT JOIN {{security_rows_in_order}} AS s USING (method)
GROUP BY method
