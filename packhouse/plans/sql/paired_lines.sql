SELECT o.*, d.* EXCLUDE (order_key, src_file, src_row, recorded_at)
FROM {{timed_orders}} AS o JOIN store_deliveries AS d USING (order_key, src_file, src_row)
