SELECT order_key, src_file, src_row, uploaded_at, option_id, n_quantity::BIGINT AS order_qty
FROM {{valid_lines}}
WHERE order_key NOT IN (SELECT order_key FROM store_orders)
QUALIFY rank() OVER (PARTITION BY order_key ORDER BY uploaded_at, src_file) = 1
