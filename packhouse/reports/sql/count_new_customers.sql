SELECT recorded_at AS run_at, platform, line_count, buyers, coalesce(added, 0) AS new_customers
FROM (
    SELECT recorded_at, platform, count(*) AS line_count, count(DISTINCT customer_mobile) AS buyers
    FROM {{valid_lines}}
    GROUP BY ALL
) AS run
LEFT JOIN (SELECT recorded_at, platform, count(*) AS added FROM {{new_customers}} GROUP BY ALL) AS gained
    USING (recorded_at, platform)
