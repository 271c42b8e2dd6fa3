WITH moves AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER in_order AS moved
    FROM {{paired_lines}}
    WHERE customer_key <> '' AND regexp_matches(address, '[^\t-\r\x1c-\x1f\x85\pZ]')
    WINDOW in_order AS (PARTITION BY customer_key ORDER BY order_time, src_file, src_row)
),
versions AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_key ORDER BY order_time, src_file, src_row) AS version
    FROM moves
)
SELECT
    customer_key,
    version,
    address,
    min(order_time) AS valid_from,
    lead(min(order_time)) OVER (PARTITION BY customer_key ORDER BY version) AS valid_to,
    count(*) AS line_count
FROM versions
GROUP BY customer_key, version, address
