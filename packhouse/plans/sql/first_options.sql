SELECT * FROM {{priced_options}} QUALIFY row_number() OVER (PARTITION BY option_id ORDER BY sheet_row) = 1
