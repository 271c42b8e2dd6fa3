SELECT
    order_key,
    first(order_status ORDER BY uploaded_at, src_file, src_row) AS first_status,
    last(order_status ORDER BY uploaded_at, src_file, src_row) AS current_status,
    min(recorded_at) AS first_seen,
    max(recorded_at) AS last_seen,
    count(*) AS line_count
FROM {{valid_lines}}
WHERE platform = '네이버' AND order_status <> ''
GROUP BY order_key
