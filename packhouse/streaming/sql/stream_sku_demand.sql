SELECT ship_date, sku_key, sum(coalesce(sku_units * n_quantity, 0))::BIGINT AS units
FROM {{valid_lines}} AS line JOIN {{first_options}} AS listed USING (option_id) JOIN option_skus USING (option_key)
WHERE sku_key IS NOT NULL
GROUP BY ALL
