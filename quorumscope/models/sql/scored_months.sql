-- The owner-months that the forecasting models score, with their true outcomes.
WITH owner_months AS {{owner_rewards_monthly}},
earners AS (
    SELECT month, owner_id, 100 * rewards / sum(rewards) OVER (PARTITION BY month) AS pct
    FROM owner_months
    WHERE rewards > 0
)
SELECT
    strftime(this.month, '%Y-%m') AS ym,
    this.owner_id,
    this.pct,
    coalesce(next.pct, 0) AS next_pct
FROM earners AS this
LEFT JOIN earners AS next
    ON next.month = this.month + INTERVAL 1 MONTH
        AND next.owner_id IS NOT DISTINCT FROM this.owner_id
WHERE date_diff('month', this.month, (SELECT max(month) FROM owner_months)) BETWEEN 2 AND 13
