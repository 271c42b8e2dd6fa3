SELECT
    delivery_key, order_key, order_id, customer_key, line.platform, address, recipient_name, recipient_mobile,
    recipient_tel, freight_terms, message, ship_date, customer_name, customer_mobile, option_key,
    sum(order_qty)::BIGINT AS order_qty
FROM {{latest_lines}} AS line LEFT JOIN {{first_customers}} AS customer USING (customer_key)
GROUP BY ALL
