SELECT * FROM store_customers QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sheet_row) = 1
