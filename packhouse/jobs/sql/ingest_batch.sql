WITH lines AS (
    SELECT 1 AS batch, * REPLACE (DATE '2025-01-15' AS ship_date)
    FROM {{export_orders}} AS o
    JOIN {{export_deliveries}} AS d USING (platform, order_key, src_file, src_row, recorded_at)
),
customers AS {{customers_after_ingest}}
SELECT * EXCLUDE (batch) FROM {{manifest_rows}}
