WITH latest AS (
    SELECT locked_fil / 1e6 AS tvl_m
    FROM network_days
    WHERE date IS NOT NULL AND locked_fil IS NOT NULL
    ORDER BY date DESC, locked_fil DESC
    LIMIT 1
)
SELECT
    file_id,
    count(*) AS samples,
    if(count(DISTINCT tvl_m) > 1, regr_intercept(attack_cost_m, tvl_m), NULL) AS intercept,
    if(count(DISTINCT tvl_m) > 1, regr_slope(attack_cost_m, tvl_m), NULL) AS slope,
    CASE
        WHEN count(DISTINCT tvl_m) > 1 AND count(DISTINCT attack_cost_m) > 1
        THEN corr(attack_cost_m, tvl_m) ^ 2
    END AS r2,
    intercept + slope * (SELECT tvl_m FROM latest) AS latest_cost_m
FROM {{sheet_files_load}}
GROUP BY file_id
