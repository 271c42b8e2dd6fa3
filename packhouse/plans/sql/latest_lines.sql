SELECT o.*, d.* EXCLUDE (order_key, src_file, src_row, recorded_at)
FROM {{latest_orders}} AS o JOIN {{latest_deliveries}} AS d USING (order_key, src_file, src_row)
