SELECT
    customer_key,
    customer_name,
    count(DISTINCT order_key) AS order_count,
    coalesce(sum(sale_amount), 0)::DECIMAL(28, 4) AS spend,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    ((SELECT max(recorded_at)::DATE FROM store_orders) - last_order)::INTEGER AS recency_days,
    rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM {{current_lines}} AS line LEFT JOIN {{first_customers}} AS customer USING (customer_key)
WHERE customer_key <> ''
GROUP BY customer_key, customer_name
