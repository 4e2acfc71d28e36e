SELECT
    'concentration' AS series,
    date::VARCHAR AS period,
    unnest(['top1_30d', 'top5_30d', 'top10_30d', 'owners_daily', 'owners_30d']) AS measure,
    unnest([top1_30d, top5_30d, top10_30d, owners_daily, owners_30d]) AS amount,
    NULL::VARCHAR AS method
FROM {{reward_concentration}}
UNION ALL
SELECT 'nakamoto', ym, unnest(['nk33', 'owners']), unnest([nk33, owners]), NULL
FROM {{nakamoto_monthly}}
