WITH counted AS (
    SELECT
        option_key,
        order_qty,
        count(d.src_row) AS by_order,
        count(*) FILTER (d.src_file = o.src_file AND d.src_row = o.src_row) AS by_line
    FROM store_orders AS o LEFT JOIN store_deliveries AS d USING (order_key, recorded_at)
    GROUP BY o.src_file, o.src_row, option_key, order_qty
)
SELECT
    sku_key,
    sum(coalesce(sku_units * order_qty, 0) * by_line)::BIGINT AS line_units,
    sum(coalesce(sku_units * order_qty, 0) * by_order)::BIGINT AS order_units,
    order_units - line_units AS excess_units
FROM counted JOIN option_skus USING (option_key)
WHERE sku_key IS NOT NULL
GROUP BY sku_key
