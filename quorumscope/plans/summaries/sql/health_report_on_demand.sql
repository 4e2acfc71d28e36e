WITH choices(settings, threshold, share_day, share_start, cost_day, cost_start) AS (
    VALUES
        ('default', 33, 'Monday', DATE '2020-08-24', 'Thursday', DATE '2020-10-01'),
        ('custom', 51, 'Friday', DATE '2021-01-01', 'Tuesday', DATE '2021-01-01')
),
smoothed AS (
    SELECT
        date,
        [
            avg(top1) OVER recent, avg(top5) OVER recent, avg(top10) OVER recent,
            owners, avg(owners) OVER recent
        ] AS amounts
    FROM {{top_k_shares_daily}}
    JOIN (SELECT date, count(*) AS owners FROM {{owner_rewards_daily}} GROUP BY date) USING (date)
    WINDOW recent AS (ORDER BY date ROWS 29 PRECEDING)
),
coefficients AS (
    SELECT
        settings,
        strftime(month, '%Y-%m') AS ym,
        min(rnk) FILTER (total > 0 AND 100 * running >= threshold * total) AS nk,
        count(*) AS owners
    FROM choices, {{ranked_owner_months}}
    GROUP BY ALL
),
records AS (SELECT * FROM cost_sheet),
sheet AS (
    SELECT settings, cost_day, line_no, date, attack_cost_m, tvl_m, roi
    FROM choices
    JOIN {{judged_records}} ON dayname(date) = cost_day
    WHERE fault IS NULL
),
extended AS (
    SELECT
        settings,
        later.date,
        later.tvl_m,
        printf('%.2f', anchors.attack_cost_m * CASE
            WHEN later.tvl_m IS NULL THEN NULL
            WHEN anchors.tvl_m = 0 THEN 1
            ELSE later.tvl_m / anchors.tvl_m
        END)::DOUBLE AS cost_m
    FROM (FROM sheet QUALIFY line_no = max(line_no) OVER (PARTITION BY settings)) AS anchors
    JOIN (SELECT date, printf('%.2f', locked_fil / 1e6)::DOUBLE AS tvl_m FROM network_days) AS later
        ON later.date > anchors.date AND dayname(later.date) = cost_day
),
security(settings, series, date, amounts) AS (
    SELECT settings, 'security_csv', date, [attack_cost_m, tvl_m, roi] FROM sheet
    UNION ALL
    SELECT settings, 'security_csv', date, [cost_m, tvl_m, if(cost_m > 0, tvl_m / cost_m, NULL)]
    FROM extended
    UNION ALL
    SELECT
        settings,
        'security_approx',
        date,
        [cost / 1e6, locked_fil / 1e6, locked_fil / nullif(cost, 0)]
    FROM (
        SELECT *, pledge_collateral_fil * (threshold / (100 - threshold)) AS cost
        FROM choices
        JOIN network_days ON dayname(date) = cost_day AND date >= cost_start
    )
)
SELECT
    settings,
    'concentration' AS series,
    date::VARCHAR AS period,
    unnest(['top1_30d', 'top5_30d', 'top10_30d', 'owners_daily', 'owners_30d']) AS measure,
    printf('%.2f', unnest(amounts))::DOUBLE AS amount
FROM choices
JOIN smoothed ON dayname(date) = share_day AND date >= share_start
UNION ALL
SELECT settings, 'nakamoto', ym, unnest(['nk', 'owners']), unnest([nk, owners]) FROM coefficients
UNION ALL
SELECT
    settings,
    series,
    date::VARCHAR,
    unnest(['attack_cost_m', 'tvl_m', 'roi']),
    printf('%.2f', unnest(amounts))::DOUBLE
FROM security
