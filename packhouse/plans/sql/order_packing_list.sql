WITH summed AS (
    SELECT
        delivery_key, order_key, customer_key, recipient_name, customer_name, address, recipient_mobile, recipient_tel,
        customer_mobile, freight_terms, message, order_id, line.platform, ship_date, option_key,
        sum(coalesce(order_qty, 0))::BIGINT AS order_qty
    FROM {{latest_lines}} AS line JOIN {{first_customers}} AS customer USING (customer_key)
    GROUP BY ALL
)
SELECT
    delivery_key, order_key, customer_key, recipient_name, customer_name, address, recipient_mobile, recipient_tel,
    customer_mobile, order_qty, freight_terms,
    coalesce(
        string_agg(sku_name, chr(10) ORDER BY option_key, sku_key NULLS FIRST, sheet_row) FILTER (named), ''
    ) AS sku_names,
    string_agg(
        (coalesce(sku_units, 0) * order_qty)::VARCHAR, chr(10) ORDER BY option_key, sku_key NULLS FIRST, sheet_row
    ) AS sku_qtys,
    message, order_id, platform, ship_date, '1' AS delivery_round
FROM summed LEFT JOIN {{named_option_skus}} AS sku USING (option_key)
GROUP BY ALL
