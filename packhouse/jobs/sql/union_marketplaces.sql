SELECT 'stored' AS origin, * FROM store_orders
UNION ALL SELECT 'export', * EXCLUDE (uploaded_at) FROM {{export_orders}}
