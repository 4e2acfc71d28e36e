SELECT * FROM {{decentralization_amounts}}
UNION ALL
SELECT
    'security',
    date::VARCHAR,
    unnest(['attack_cost_m', 'tvl_m', 'roi']),
    unnest([attack_cost_m, tvl_m, roi]),
    method
FROM {{attack_cost_estimate}}
