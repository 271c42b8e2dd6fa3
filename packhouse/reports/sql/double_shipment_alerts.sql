WITH compared AS (
    SELECT
        late.order_key,
        late.src_file,
        count(DISTINCT (early.recorded_at, early.src_file)) AS earlier_uploads,
        min(early.ship_date) AS first_ship_date,
        bool_and(early.address <> late.address) AS new_address
    FROM {{latest_deliveries}} AS late
    JOIN store_deliveries AS early
        ON early.order_key = late.order_key AND (early.recorded_at, early.src_file) < (late.recorded_at, late.src_file)
    GROUP BY late.order_key, late.src_file, late.src_row
)
SELECT
    order_key, src_file, count(*) AS line_count, earlier_uploads, first_ship_date, bool_or(new_address) AS new_address
FROM compared
GROUP BY ALL
