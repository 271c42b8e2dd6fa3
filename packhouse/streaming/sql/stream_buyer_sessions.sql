WITH gaps AS (
    SELECT
        *,
        order_time > lag(order_time) OVER (PARTITION BY customer_key ORDER BY order_time) + INTERVAL 1 HOUR AS opens
    FROM {{timed_orders}}
    WHERE customer_key <> ''
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_key ORDER BY order_time) AS number FROM gaps)
SELECT
    customer_key,
    min(order_time) AS session_start,
    max(order_time) AS session_end,
    count(DISTINCT order_key) AS order_count,
    count(*) AS line_count
FROM numbered
GROUP BY customer_key, number
HAVING order_count > 1
