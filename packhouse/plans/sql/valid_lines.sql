-- The cleaned export rows that have an order id. Each column of quantities or won is also read into n_<column>.
WITH bare AS (
    SELECT
        *,
        replace(COLUMNS('^(quantity|.*_(amount|price|discount|coupon|fee|due))$'), ',', '') AS "bare_\1"
    FROM {{cleaned_export_rows}}
    WHERE order_id <> ''
)
SELECT
    *,
    CASE
        WHEN COLUMNS('^bare_(.*)') = '' THEN 0
        WHEN regexp_full_match(COLUMNS('^bare_(.*)'), '[+-]?[0-9]{1,14}') THEN COLUMNS('^bare_(.*)')::HUGEINT
    END AS "n_\1",
    CASE platform WHEN '11st' THEN mobile WHEN '올웨이즈' THEN recipient_mobile ELSE buyer_mobile END AS customer_mobile,
    if(platform = '올웨이즈', recipient_name, buyer_name) AS customer_name,
    order_id || '_' || platform AS order_key,
    product_id || '_' || option_name AS option_id,
    date_trunc('second', uploaded_at) AS recorded_at,
    uploaded_at::DATE + if(hour(uploaded_at) >= 18, 1, 0) AS ship_date
FROM bare
