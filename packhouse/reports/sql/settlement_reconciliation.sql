SELECT
    src_file,
    src_row,
    order_key,
    platform,
    settlement_amount,
    (sale_amount::DECIMAL(24, 4) - discount_amount - abs(platform_fee))::DECIMAL(28, 4) AS expected_amount,
    (settlement_amount - expected_amount)::DECIMAL(28, 4) AS gap,
    CASE WHEN gap < 0 THEN 'under' WHEN gap > 0 THEN 'over' ELSE 'unknown' END AS finding
FROM {{current_lines}}
WHERE gap IS DISTINCT FROM 0
