SELECT
    ship_date,
    sku_key,
    sku_name,
    sum(coalesce(sku_units * order_qty, 0))::BIGINT AS units,
    count(DISTINCT order_key) AS order_count,
    count(DISTINCT address) AS address_count
FROM {{paired_lines}} AS line JOIN {{named_option_skus}} AS sku USING (option_key)
WHERE sku_key IS NOT NULL
GROUP BY ALL
