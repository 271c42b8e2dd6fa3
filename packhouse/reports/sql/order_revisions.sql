WITH uploads AS (
    SELECT
        order_key,
        recorded_at,
        count(*) AS lines,
        coalesce(sum(order_qty), 0)::BIGINT AS quantity,
        coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS sales,
        row_number() OVER (PARTITION BY order_key ORDER BY recorded_at, src_file) AS number
    FROM store_orders
    GROUP BY order_key, recorded_at, src_file
)
SELECT
    order_key,
    min(recorded_at) AS first_seen,
    max(recorded_at) AS last_seen,
    arg_min(lines, number) AS first_lines,
    arg_max(lines, number) AS last_lines,
    arg_min(quantity, number) AS first_quantity,
    arg_max(quantity, number) AS last_quantity,
    arg_min(sales, number) AS first_sales,
    arg_max(sales, number) AS last_sales
FROM uploads
GROUP BY order_key
HAVING (first_lines, first_quantity, first_sales) <> (last_lines, last_quantity, last_sales)
