WITH RECURSIVE basket AS (
    SELECT DISTINCT order_key, sku_key
    FROM {{current_lines}} AS line JOIN option_skus USING (option_key)
    WHERE sku_key IS NOT NULL
),
subsets (order_key, keys) AS (
    SELECT order_key, [sku_key] FROM basket
    UNION ALL
    SELECT order_key, keys || [sku_key]
    FROM subsets JOIN basket USING (order_key)
    WHERE sku_key > keys[-1] AND len(keys) < 4
)
SELECT
    array_to_string(keys, '+') AS bundle,
    len(keys)::INTEGER AS sku_count,
    count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_key) FROM basket) AS support
FROM subsets
WHERE len(keys) > 1
GROUP BY keys
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT order_key) FROM basket)
