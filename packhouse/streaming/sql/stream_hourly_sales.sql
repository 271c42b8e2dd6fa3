SELECT
    platform,
    date_trunc('hour', order_time) AS hour_start,
    count(*) AS line_count,
    coalesce(sum(order_qty), 0)::BIGINT AS quantity,
    coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS sales,
    count(*) FILTER (recorded_at > order_time + INTERVAL 24 HOUR) AS late_lines
FROM {{timed_orders}}
GROUP BY ALL
