SELECT
    *,
    coalesce(
        CASE WHEN regexp_full_match(ordered_at, '\d{4}([-/.]\d\d){2} ([01]\d|2[0-3])(:[0-5]\d){2}')
            AND ordered_at >= '0001'
            THEN try_strptime(translate(ordered_at, '/.', '--'), '%Y-%m-%d %H:%M:%S') END,
        recorded_at
    ) AS order_time,
    order_time::DATE AS order_date,
    strftime(order_time, '%Y-%m') AS order_month
FROM store_orders
