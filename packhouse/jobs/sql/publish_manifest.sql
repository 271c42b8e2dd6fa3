SELECT
    row_number() OVER (
        ORDER BY delivery_key, order_key, customer_key, recipient_name, customer_name, address, recipient_mobile,
            recipient_tel, customer_mobile, freight_terms, message, order_id, platform, ship_date, sku_names
    ) AS position,
    *
FROM {{shipping_manifest}}
