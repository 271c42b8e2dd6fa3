SELECT
    row_number() OVER (ORDER BY order_id, platform, uploaded_at, src_file, src_row) AS position,
    order_id, platform, uploaded_at, src_file, src_row, option_id, order_qty, booked.sale_amount
FROM {{valid_lines}} AS line JOIN {{export_orders}} AS booked USING (order_id, platform, uploaded_at, src_file, src_row)
