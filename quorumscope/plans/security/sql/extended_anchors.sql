-- Extends each row of `anchors`, which the including definition provides.
SELECT *, if(attack_cost_m > 0, printf('%.2f', tvl_m / attack_cost_m)::DOUBLE, NULL) AS roi
FROM (
    SELECT
        anchors.file_id,
        anchors.date AS anchor_date,
        later.date,
        printf('%.2f', anchors.attack_cost_m * CASE
            WHEN later.tvl_m IS NULL THEN NULL
            WHEN anchors.tvl_m = 0 THEN 1
            ELSE later.tvl_m / anchors.tvl_m
        END)::DOUBLE AS attack_cost_m,
        later.tvl_m
    FROM anchors
    JOIN (
        SELECT date, printf('%.2f', locked_fil / 1e6)::DOUBLE AS tvl_m
        FROM network_days
        WHERE dayname(date) = 'Thursday'
    ) AS later ON later.date > anchors.date
)
