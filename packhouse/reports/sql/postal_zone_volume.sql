SELECT
    ship_date,
    CASE length(code) WHEN 5 THEN code[1:2] WHEN 4 THEN '0' || code[1] ELSE 'unknown' END AS zone,
    count(*) AS line_count,
    count(DISTINCT order_key) AS order_count,
    count(DISTINCT address) AS stops
FROM (
    SELECT *, regexp_extract(postal_code, '^[\t-\r\x1c-\x1f\x85\pZ]*([0-9]+)[\t-\r\x1c-\x1f\x85\pZ]*$', 1) AS code
    FROM store_deliveries
)
GROUP BY ALL
