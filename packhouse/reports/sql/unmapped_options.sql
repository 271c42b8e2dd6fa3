SELECT
    platform,
    option_id,
    if(listed.sheet_row IS NULL, 'not_in_catalogue', 'no_skus') AS reason,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(coalesce(n_quantity, 0))::BIGINT AS quantity,
    min(recorded_at) AS first_seen
FROM {{valid_lines}} AS line LEFT JOIN {{first_options}} AS listed USING (option_id)
WHERE NOT EXISTS (SELECT 1 FROM option_skus WHERE option_skus.option_key = listed.option_key)
GROUP BY ALL
