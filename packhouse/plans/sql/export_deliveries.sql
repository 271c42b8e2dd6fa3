SELECT
    '배송_' || order_key AS delivery_key,
    order_key,
    address,
    postal_code,
    if(platform = '올웨이즈', door_code, message) AS message,
    ship_date,
    '1' AS delivery_round,
    if(platform = '올웨이즈', receive_method, delivery_method) AS pickup_method,
    '' AS pickup_date,
    if(platform = '11st', mobile, recipient_mobile) AS recipient_mobile,
    if(platform = '11st', tel, recipient_tel) AS recipient_tel,
    recipient_name,
    '' AS freight_terms,
    '' AS freight_amount,
    recorded_at,
    src_file,
    src_row,
    platform
FROM {{valid_lines}}
