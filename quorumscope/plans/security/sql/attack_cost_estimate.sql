SELECT
    date,
    printf('%.2f', cost / 1e6)::DOUBLE AS attack_cost_m,
    printf('%.2f', locked_fil / 1e6)::DOUBLE AS tvl_m,
    printf('%.2f', locked_fil / nullif(cost, 0))::DOUBLE AS roi,
    'approx' AS method
FROM (SELECT *, pledge_collateral_fil * (33 / 67) AS cost FROM network_days)
WHERE dayname(date) = 'Thursday' AND date >= DATE '2020-10-01'
