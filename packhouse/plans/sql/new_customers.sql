SELECT
    customer_mobile || '_' || platform AS customer_key,
    buyer_id AS customer_id,
    customer_name,
    customer_mobile,
    if(platform = '11st', tel, buyer_tel) AS customer_tel,
    platform,
    recorded_at,
    order_key AS first_order_key
FROM {{valid_lines}} AS line
WHERE NOT EXISTS (
    SELECT 1 FROM store_customers AS known
    WHERE known.platform = line.platform AND known.customer_mobile = line.customer_mobile
)
QUALIFY row_number() OVER (PARTITION BY platform, customer_mobile ORDER BY uploaded_at, src_file, src_row) = 1
