SELECT 'store_customers' AS table_name, max(recorded_at) AS recorded_at, count(*) AS row_count
FROM store_customers
WHERE recorded_at = (SELECT max(recorded_at) FROM store_customers)
UNION ALL SELECT 'store_orders', max(recorded_at), count(*) FROM {{latest_orders}}
UNION ALL SELECT 'store_deliveries', max(recorded_at), count(*) FROM {{latest_deliveries}}
