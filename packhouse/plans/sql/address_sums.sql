-- One labelled sum per batch, address and SKU name. The enclosing statement provides lines and customers.
WITH listed AS (
    SELECT
        batch,
        address,
        sku_name,
        list(delivery_key ORDER BY line_order) AS delivery_keys,
        list(order_key ORDER BY line_order) AS order_keys,
        list(order_id ORDER BY line_order) AS order_ids,
        first(line.customer_key ORDER BY line_order) AS customer_key,
        any_value(customer_name ORDER BY line_order) AS customer_name,
        any_value(customer_mobile ORDER BY line_order) AS customer_mobile,
        max(recipient_name) AS recipient_name,
        max(recipient_mobile) AS recipient_mobile,
        max(recipient_tel) AS recipient_tel,
        max(freight_terms) AS freight_terms,
        max(message) AS message,
        max(customer.platform) AS platform,
        max(ship_date) AS ship_date,
        sum(coalesce(sku_units * order_qty, 0))::BIGINT AS sku_qty
    FROM (
        SELECT *, rank() OVER (ORDER BY delivery_key, order_key, order_id, customer_key) AS line_order FROM lines
    ) AS line
    JOIN {{named_option_skus}} AS sku ON sku.option_key = line.option_key AND sku.named
    LEFT JOIN (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sheet_row NULLS LAST) = 1
    ) AS customer ON customer.customer_key = line.customer_key
    GROUP BY batch, address, sku_name
)
SELECT
    batch,
    array_to_string([k FOR k, i IN delivery_keys IF list_position(delivery_keys, k) = i], chr(10)) AS delivery_key,
    array_to_string([k FOR k, i IN order_keys IF list_position(order_keys, k) = i], chr(10)) AS order_key,
    customer_key, recipient_name, customer_name, address, recipient_mobile, recipient_tel, customer_mobile,
    freight_terms, message,
    array_to_string([k FOR k, i IN order_ids IF list_position(order_ids, k) = i], chr(10)) AS order_id,
    platform, ship_date, '1' AS delivery_round, sku_name, sku_qty
FROM listed
