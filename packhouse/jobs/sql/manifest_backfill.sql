WITH lines AS (
    SELECT recorded_at AS batch, *
    FROM store_orders JOIN store_deliveries USING (order_key, src_file, src_row, recorded_at)
),
customers AS (FROM store_customers)
SELECT batch AS recorded_at, * EXCLUDE (batch) FROM {{manifest_rows}}
