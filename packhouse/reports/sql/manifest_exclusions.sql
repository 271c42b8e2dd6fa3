WITH lines AS (
    SELECT * FROM store_deliveries LEFT JOIN store_orders USING (order_key, src_file, src_row, recorded_at)
),
items AS (
    SELECT
        *,
        bool_or(customer_key IN (SELECT customer_key FROM store_customers))
            OVER (PARTITION BY recorded_at, address, sku_name) AS vouched_for
    FROM lines LEFT JOIN {{named_option_skus}} AS sku USING (option_key)
)
SELECT
    src_file, src_row, recorded_at, order_key, address,
    CASE
        WHEN count(order_id) = 0 THEN 'no_order'
        WHEN count(sheet_row) = 0 THEN 'no_sku'
        WHEN NOT bool_and(named) THEN 'unnamed_sku'
        WHEN NOT bool_and(vouched_for) THEN 'no_customer'
    END AS reason
FROM items
GROUP BY src_file, src_row, recorded_at, order_key, address
HAVING reason IS NOT NULL
