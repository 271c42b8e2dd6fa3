-- The first stored row of each platform and mobile, cleaned.
SELECT * FROM {{cleaned_customers}}
QUALIFY row_number() OVER (PARTITION BY platform, customer_mobile ORDER BY sheet_row) = 1
