WITH waits AS (
    SELECT platform, (min(ship_date) - min(order_date))::INTEGER AS lead_days
    FROM {{timed_orders}} AS o JOIN (SELECT DISTINCT order_key, ship_date FROM store_deliveries) AS d USING (order_key)
    GROUP BY platform, order_key
)
SELECT DISTINCT
    platform,
    lead_days,
    count(*) OVER (PARTITION BY platform, lead_days) AS order_count,
    cume_dist() OVER (PARTITION BY platform ORDER BY lead_days) AS cumulative_share
FROM waits
