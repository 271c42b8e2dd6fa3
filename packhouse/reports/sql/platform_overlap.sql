WITH people AS (
    SELECT platform, list(DISTINCT regexp_replace(customer_mobile, '[^0-9]', '', 'g')) AS phones
    FROM store_customers
    WHERE regexp_matches(customer_mobile, '[0-9]')
    GROUP BY platform
)
SELECT
    a.platform AS platform_a,
    b.platform AS platform_b,
    len(a.phones) AS people_a,
    len(b.phones) AS people_b,
    len(list_intersect(a.phones, b.phones)) AS shared,
    shared / (people_a + people_b - shared) AS overlap
FROM people AS a JOIN people AS b ON a.platform < b.platform
