WITH sold AS (
    SELECT
        platform,
        order_month,
        option_key,
        coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS sales,
        coalesce(sum(order_qty), 0)::BIGINT AS quantity
    FROM {{current_lines}}
    WHERE option_key <> ''
    GROUP BY ALL
)
SELECT
    platform,
    order_month,
    row_number() OVER (PARTITION BY platform, order_month ORDER BY sales DESC, option_key)::INTEGER AS position,
    option_key,
    option_id,
    sales,
    quantity
FROM sold
LEFT JOIN (
    SELECT option_key, arg_min(option_id, sheet_row) AS option_id FROM {{cleaned_options}} GROUP BY ALL
) AS listed USING (option_key)
QUALIFY position <= 10
