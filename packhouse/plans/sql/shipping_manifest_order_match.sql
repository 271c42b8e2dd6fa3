WITH lines AS (SELECT 1 AS batch, * FROM {{latest_orders}} AS o JOIN {{latest_deliveries}} AS d USING (order_key)),
customers AS (FROM store_customers)
SELECT * EXCLUDE (batch) FROM {{manifest_rows}}
