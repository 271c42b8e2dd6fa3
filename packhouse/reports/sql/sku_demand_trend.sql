WITH daily AS (
    SELECT sku_key, order_date, sum(coalesce(sku_units * order_qty, 0))::BIGINT AS units
    FROM {{current_lines}} AS line JOIN option_skus USING (option_key)
    WHERE sku_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(if(today.order_date - past.order_date < 7, past.units, 0))::BIGINT AS week_units,
    sum(if(today.order_date - past.order_date BETWEEN 7 AND 13, past.units, 0))::BIGINT AS previous_week_units,
    sum(past.units)::BIGINT AS total_units
FROM daily AS today JOIN daily AS past ON past.sku_key = today.sku_key AND past.order_date <= today.order_date
GROUP BY ALL
