SELECT
    row_number() OVER (ORDER BY address, sku_name DESC) AS position,
    address,
    sku_name,
    sum(coalesce(sku_units * order_qty, 0))::BIGINT AS sku_qty,
    count(DISTINCT order_key) AS order_count
FROM {{latest_lines}} AS line JOIN {{named_option_skus}} AS sku USING (option_key)
WHERE named
GROUP BY address, sku_name
