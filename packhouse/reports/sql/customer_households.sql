WITH RECURSIVE phones AS (
    SELECT customer_key, nullif(regexp_replace(customer_mobile, '[^0-9]', '', 'g'), '') AS phone
    FROM {{first_customers}}
),
traits AS (
    SELECT customer_key, 'phone ' || phone AS trait FROM phones
    UNION
    SELECT customer_key, 'home ' || nullif(regexp_replace(address, '[,\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), '')
    FROM {{paired_lines}} AS line JOIN phones USING (customer_key)
    WHERE regexp_replace(recipient_mobile, '[^0-9]', '', 'g') = phone
),
links AS (
    SELECT DISTINCT a.customer_key AS here, b.customer_key AS there FROM traits AS a JOIN traits AS b USING (trait)
),
reach (customer_key, here) AS (
    SELECT customer_key, customer_key FROM phones
    UNION
    SELECT customer_key, there FROM reach JOIN links USING (here)
)
SELECT customer_key, min(here) AS household_key, count(*) AS members FROM reach GROUP BY customer_key
