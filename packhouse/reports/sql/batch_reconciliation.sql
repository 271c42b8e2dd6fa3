SELECT
    recorded_at,
    src_file,
    count(order_id) AS order_rows,
    count(delivery_key) AS delivery_rows,
    count(order_id || delivery_key) AS paired_rows,
    CASE
        WHEN order_rows = 0 THEN 'no_orders'
        WHEN delivery_rows = 0 THEN 'no_deliveries'
        WHEN paired_rows = count(*) THEN 'complete'
        ELSE 'partial'
    END AS status
FROM store_orders FULL JOIN store_deliveries USING (recorded_at, src_file, src_row, order_key)
GROUP BY recorded_at, src_file
