SELECT
    platform,
    product_id,
    option_id,
    count(*) AS line_count,
    option_discount,
    product_discount,
    sum(option_discount - product_discount)::BIGINT AS payout_gap
FROM {{valid_lines}} AS line JOIN {{line_lookups}} AS found USING (order_key, src_file, src_row, option_id)
WHERE platform = '쿠팡' AND option_discount IS DISTINCT FROM product_discount
GROUP BY ALL
