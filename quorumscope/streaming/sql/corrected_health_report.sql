WITH mapping AS {{transferred_providers}},
providers AS (SELECT *, NULL AS region_name FROM mapping),
provider_days AS {{merge_reward_updates}}
SELECT * FROM {{health_report_estimated}}
