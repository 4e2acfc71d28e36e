WITH published AS {{reward_concentration}},
restated AS (
    WITH provider_days AS {{merge_reward_updates}}
    SELECT * FROM {{reward_concentration}}
)
SELECT
    date,
    published.top1_30d AS top1_before,
    restated.top1_30d AS top1_after,
    published.top5_30d AS top5_before,
    restated.top5_30d AS top5_after,
    published.top10_30d AS top10_before,
    restated.top10_30d AS top10_after,
    published.owners_daily AS owners_before,
    restated.owners_daily AS owners_after,
    (top1_before, top5_before, top10_before, owners_before)
        IS DISTINCT FROM (top1_after, top5_after, top10_after, owners_after) AS changed
FROM published
FULL JOIN restated USING (date)
