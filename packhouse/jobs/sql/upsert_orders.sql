WITH incoming AS (
    SELECT * EXCLUDE (uploaded_at) FROM {{export_orders}}
    QUALIFY rank() OVER (PARTITION BY order_key ORDER BY uploaded_at DESC, src_file DESC) = 1
)
SELECT 'kept' AS action, * FROM store_orders WHERE order_key NOT IN (SELECT order_key FROM incoming)
UNION ALL SELECT if(order_key IN (SELECT order_key FROM store_orders), 'updated', 'inserted'), * FROM incoming
