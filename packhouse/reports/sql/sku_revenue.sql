WITH items AS (
    SELECT *, sku_units / sum(sku_units) OVER (PARTITION BY src_file, src_row) AS share
    FROM {{current_lines}} AS line
    LEFT JOIN (FROM option_skus WHERE regexp_matches(sku_key, '[^\t-\r\x1c-\x1f\x85\pZ]') AND sku_units > 0) AS usable
        USING (option_key)
)
SELECT
    platform,
    coalesce(sku_key, '') AS sku_key,
    sum(coalesce(sku_units * order_qty, 0))::BIGINT AS units,
    sum(coalesce(sale_amount, 0)::DOUBLE * coalesce(share, 1)) AS revenue
FROM items
GROUP BY ALL
