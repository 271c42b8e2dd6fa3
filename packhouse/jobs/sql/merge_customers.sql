SELECT *, false AS is_new FROM store_customers
UNION ALL
SELECT
    (SELECT coalesce(max(sheet_row), 1) FROM store_customers)
        + row_number() OVER (ORDER BY recorded_at, customer_name, customer_key),
    * EXCLUDE (first_order_key),
    true
FROM {{new_customers}}
