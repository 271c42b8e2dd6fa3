SELECT
    platform,
    option_key,
    count(platform_fee) AS line_count,
    sum(sale_amount::DOUBLE * abs(platform_fee))
        / sum(sale_amount::DOUBLE ^ 2) FILTER (platform_fee IS NOT NULL) AS fee_rate,
    count(*) - line_count AS missing_lines,
    fee_rate * coalesce(sum(sale_amount) FILTER (platform_fee IS NULL), 0) AS estimated_fees
FROM {{current_lines}}
WHERE sale_amount > 0
GROUP BY platform, option_key
HAVING line_count > 0
