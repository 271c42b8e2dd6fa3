WITH lines AS (SELECT 1 AS batch, * FROM {{latest_lines}}), customers AS (FROM store_customers)
SELECT * EXCLUDE (batch) FROM {{manifest_rows}}
