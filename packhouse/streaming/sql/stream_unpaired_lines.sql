WITH sides AS (
    SELECT 'delivery' AS missing, src_file, src_row, order_key, recorded_at FROM store_orders
    UNION ALL SELECT 'order', src_file, src_row, order_key, recorded_at FROM store_deliveries
)
SELECT * FROM sides AS line
WHERE NOT EXISTS (
    SELECT 1 FROM sides AS other
    WHERE other.missing <> line.missing
        AND other.order_key = line.order_key AND other.src_file = line.src_file AND other.src_row = line.src_row
        AND other.recorded_at BETWEEN line.recorded_at - INTERVAL 10 MINUTE AND line.recorded_at + INTERVAL 10 MINUTE
)
