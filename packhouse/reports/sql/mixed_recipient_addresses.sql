SELECT
    recorded_at,
    address,
    count(DISTINCT (recipient_name, recipient_mobile)) AS recipients,
    count(DISTINCT order_key) AS order_count,
    max(recipient_name) AS label_name,
    max(recipient_mobile) AS label_mobile,
    NOT list_contains(list([recipient_name, recipient_mobile]), [label_name, label_mobile]) AS mismatched
FROM store_deliveries
GROUP BY recorded_at, address
HAVING recipients > 1
