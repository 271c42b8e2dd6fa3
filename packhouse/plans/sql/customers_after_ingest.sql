-- The stored customers and the new ones. The new ones have no sheet_row, so they sort last.
SELECT * FROM store_customers UNION ALL BY NAME SELECT * EXCLUDE (first_order_key) FROM {{new_customers}}
