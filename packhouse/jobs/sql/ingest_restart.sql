WITH written (table_name, key, added) AS (
    SELECT 'customers', customer_key, sheet_row IS NULL FROM {{customers_after_ingest}}
    UNION ALL SELECT 'orders', order_key, false FROM store_orders
    UNION ALL SELECT 'orders', order_key, true FROM {{valid_lines}}
    UNION ALL SELECT 'deliveries', delivery_key, false FROM store_deliveries
    UNION ALL SELECT 'deliveries', delivery_key, true FROM {{export_deliveries}}
    UNION ALL SELECT 'manifest', address, true FROM {{ingest_batch}}
)
SELECT table_name, count(key) AS total_rows, count(*) FILTER (added) AS added_rows, count(DISTINCT key) AS distinct_keys
FROM (VALUES ('customers'), ('orders'), ('deliveries'), ('manifest')) AS every (table_name)
LEFT JOIN written USING (table_name)
GROUP BY table_name
