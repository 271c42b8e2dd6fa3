WITH RECURSIVE bought AS (
    SELECT order_key, src_file, src_row, order_time, regexp_replace(customer_mobile, '[^0-9]', '', 'g') AS buyer
    FROM {{timed_orders}} AS o JOIN {{first_customers}} AS customer USING (customer_key)
    WHERE buyer <> ''
),
presents AS (
    SELECT buyer AS giver, order_time, regexp_replace(recipient_mobile, '[^0-9]', '', 'g') AS recipient
    FROM bought JOIN store_deliveries USING (order_key, src_file, src_row)
    WHERE recipient <> buyer
),
referred AS (
    SELECT person, first_order, first(giver ORDER BY order_time, giver) AS referrer
    FROM (SELECT buyer AS person, min(order_time) AS first_order FROM bought GROUP BY buyer) AS buyers
    LEFT JOIN presents ON recipient = person AND order_time < first_order
    GROUP BY person, first_order
),
chains AS (
    SELECT *, person AS root, 0 AS generation FROM referred WHERE referrer IS NULL
    UNION ALL
    SELECT referred.*, root, generation + 1 FROM referred JOIN chains ON referred.referrer = chains.person
)
SELECT * FROM chains
