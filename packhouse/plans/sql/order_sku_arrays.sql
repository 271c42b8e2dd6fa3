WITH summed AS (
    SELECT
        delivery_key, o.order_key, customer_key, recipient_name, address, recipient_mobile, recipient_tel,
        freight_terms, message, order_id, platform, ship_date, option_key, sum(order_qty)::BIGINT AS order_qty
    FROM store_deliveries AS d
    LEFT JOIN store_orders AS o ON o.order_key = d.order_key AND o.src_file = d.src_file AND o.src_row = d.src_row
    GROUP BY ALL
),
listed AS (
    SELECT
        option_key, delivery_key, order_key, customer_key, recipient_name, customer_name, address, recipient_mobile,
        recipient_tel, customer_mobile, order_qty, freight_terms,
        list(sku_name ORDER BY sku_name NULLS FIRST, sku_units::VARCHAR NULLS FIRST) AS sku_names,
        list(sku_units::VARCHAR ORDER BY sku_name NULLS FIRST, sku_units::VARCHAR NULLS FIRST) AS sku_qtys,
        message, order_id, summed.platform, ship_date, '1' AS delivery_round
    FROM summed
    LEFT JOIN {{first_customers}} AS customer USING (customer_key)
    LEFT JOIN {{named_option_skus}} AS sku USING (option_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (option_key) FROM listed
