SELECT
    CASE grouping(line.platform, line.order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'platform' ELSE 'total' END AS level,
    coalesce(line.platform, 'all') AS platform,
    coalesce(line.order_month, 'all') AS order_month,
    count(*) AS line_count,
    coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS sales,
    coalesce(sum(discount_amount), 0)::DECIMAL(28, 4) AS discounts,
    coalesce(sum(abs(platform_fee)), 0)::DECIMAL(28, 4) AS fees,
    coalesce(sum(settlement_amount), 0)::DECIMAL(28, 4) AS settlements,
    coalesce(sum(shipping_fee), 0)::DECIMAL(28, 4) AS shipping_fees,
    fees::DOUBLE / nullif(sales, 0)::DOUBLE AS fee_rate
FROM {{current_lines}} AS line
GROUP BY ROLLUP (line.platform, line.order_month)
