WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name, order_key ORDER BY recorded_at DESC, src_file DESC) AS age
    FROM (
        SELECT 'orders' AS table_name, order_key, recorded_at, src_file FROM store_orders
        UNION ALL SELECT 'deliveries', order_key, recorded_at, src_file FROM store_deliveries
    )
)
SELECT
    table_name,
    order_key,
    max(age) AS uploads,
    arg_min(recorded_at, age) AS kept_at,
    arg_min(src_file, age) AS kept_file,
    count(*) FILTER (age = 1) AS rows_kept,
    count(*) FILTER (age > 1) AS rows_removed
FROM ranked
GROUP BY table_name, order_key
HAVING uploads > 1
