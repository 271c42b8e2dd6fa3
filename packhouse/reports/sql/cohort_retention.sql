WITH lines AS (
    SELECT
        *,
        min(order_date) OVER (PARTITION BY platform, customer_key) AS joined,
        strftime(joined, '%Y-%m') AS cohort_month
    FROM {{current_lines}}
    WHERE customer_key <> ''
),
cohorts AS (SELECT platform, cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    platform,
    cohort_month,
    date_diff('month', joined, order_date)::INTEGER AS months_later,
    count(DISTINCT customer_key) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM lines JOIN cohorts USING (platform, cohort_month)
GROUP BY platform, cohort_month, months_later, cohort_size
