SELECT
    order_key,
    src_file,
    src_row,
    line.option_id,
    booked.option_key,
    if(chosen.sheet_row IS NULL, 0, chosen.discount) AS option_discount,
    if(product.sheet_row IS NULL, 0, product.discount) AS product_discount,
    customer_key
FROM {{valid_lines}} AS line
JOIN {{export_orders}} AS booked USING (order_key, src_file, src_row)
LEFT JOIN {{first_options}} AS chosen ON chosen.option_id = line.option_id
LEFT JOIN {{last_product_options}} AS product ON product.product_id = line.product_id
