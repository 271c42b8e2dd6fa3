SELECT
    line.order_key,
    coalesce(chosen.option_key, '') AS option_key,
    coalesce(buyer.customer_key, line.customer_mobile || '_' || line.platform) AS customer_key,
    order_id,
    ordered_at,
    if(line.platform IN ('쿠팡', '올웨이즈'), ordered_at, paid_at) AS paid_at,
    try_cast(CASE line.platform
        WHEN '11st' THEN n_order_amount
        WHEN '네이버' THEN n_product_price + n_option_price * n_quantity
        WHEN '쿠팡' THEN n_paid_amount
        WHEN '올웨이즈' THEN n_product_price
        ELSE n_sale_amount
    END AS DECIMAL(18, 4)) AS sale_amount,
    try_cast(CASE line.platform
        WHEN '11st' THEN n_seller_discount + n_extra_discount
        WHEN '올웨이즈' THEN n_platform_coupon + n_seller_coupon
        WHEN '옥션' THEN n_seller_coupon + n_buyer_coupon + n_member_discount
        ELSE if(chosen.option_id IS NULL, 0, chosen.discount)
    END AS DECIMAL(18, 4)) AS discount_amount,
    try_cast(CASE line.platform
        WHEN '네이버' THEN (n_payment_fee + n_sales_fee)::DECIMAL(30, 4)
        WHEN '쿠팡' THEN n_paid_amount::DECIMAL(20, 0) * 0.1166
        WHEN '올웨이즈' THEN 0
        ELSE n_service_fee::DECIMAL(30, 4)
    END AS DECIMAL(18, 4)) AS platform_fee,
    try_cast(CASE line.platform
        WHEN '쿠팡' THEN n_paid_amount::DECIMAL(20, 0) * 0.8834 - if(product.product_id IS NULL, 0, product.discount)
        ELSE n_settlement_due::DECIMAL(30, 4)
    END AS DECIMAL(18, 4)) AS settlement_amount,
    n_shipping_fee::DECIMAL(18, 4) AS shipping_fee,
    n_quantity::BIGINT AS order_qty,
    gift,
    '' AS total_weight,
    order_status,
    line.platform,
    line.recorded_at,
    src_file,
    src_row,
    uploaded_at
FROM {{valid_lines}} AS line
LEFT JOIN {{first_options}} AS chosen ON chosen.option_id = line.option_id
LEFT JOIN {{last_product_options}} AS product ON product.product_id = line.product_id
LEFT JOIN {{first_buyers}} AS buyer ON buyer.platform = line.platform AND buyer.customer_mobile = line.customer_mobile
