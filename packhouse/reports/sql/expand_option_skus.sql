SELECT
    address, order_key, src_file, src_row, option_key, sku_key, sku_name,
    sum(coalesce(sku_units * order_qty, 0))::BIGINT AS sku_qty
FROM {{latest_lines}} AS line JOIN {{named_option_skus}} AS sku USING (option_key)
WHERE sku_key IS NOT NULL
GROUP BY ALL
