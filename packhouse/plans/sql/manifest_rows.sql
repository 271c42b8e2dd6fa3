-- The manifest of each batch. The enclosing statement provides lines and customers.
WITH labelled AS (
    SELECT
        * EXCLUDE (sku_name, sku_qty),
        string_agg(sku_name, chr(10) ORDER BY sku_name DESC) AS sku_names,
        string_agg(sku_qty::VARCHAR, chr(10) ORDER BY sku_name DESC) AS sku_qtys
    FROM {{address_sums}}
    WHERE customer_name IS NOT NULL
    GROUP BY ALL
),
scrubbed AS (SELECT batch, ship_date, regexp_replace(COLUMNS(* EXCLUDE (batch, ship_date)), '^nan$', '') FROM labelled)
SELECT
    batch, delivery_key, order_key, customer_key, recipient_name, customer_name, address, recipient_mobile,
    recipient_tel, customer_mobile, freight_terms, message, order_id, platform, ship_date, delivery_round, sku_names,
    sku_qtys
FROM scrubbed
