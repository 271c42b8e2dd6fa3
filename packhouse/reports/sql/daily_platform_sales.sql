SELECT
    order_date,
    platform,
    count(DISTINCT order_key) AS order_count,
    count(DISTINCT customer_key) FILTER (customer_key <> '') AS buyers,
    coalesce(sum(order_qty), 0)::BIGINT AS quantity,
    coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS sales,
    coalesce(sum(discount_amount), 0)::DECIMAL(28, 4) AS discounts,
    coalesce(sum(abs(platform_fee)), 0)::DECIMAL(28, 4) AS fees,
    coalesce(sum(settlement_amount), 0)::DECIMAL(28, 4) AS settlements,
    coalesce(sum(shipping_fee), 0)::DECIMAL(28, 4) AS shipping_fees
FROM {{current_lines}}
GROUP BY ALL
