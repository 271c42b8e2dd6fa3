WITH cells (dimension, item) AS (
    SELECT 'option_key', option_key FROM store_orders
    UNION ALL SELECT 'customer_key', customer_key FROM store_orders
    UNION ALL SELECT 'address', address FROM store_deliveries
)
SELECT dimension, item, count(*) AS line_count, (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_rows
FROM cells
GROUP BY dimension, item
QUALIFY line_count >= total_rows * 0.0015::DOUBLE
