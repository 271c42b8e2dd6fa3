SELECT row_number() OVER (ORDER BY customer_name, customer_key) AS position, * EXCLUDE (first_order_key)
FROM {{new_customers}}
