SELECT * FROM {{priced_options}} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sheet_row DESC) = 1
