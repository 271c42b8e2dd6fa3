SELECT
    platform,
    src_file,
    src_row,
    column_name,
    CASE
        WHEN column_name = 'order_id' AND cell = '' THEN 'no_order_id'
        WHEN bool_or(column_name = 'order_id' AND cell = '') OVER (PARTITION BY platform, src_file, src_row) THEN NULL
        WHEN column_name = 'address' AND cell = '' THEN 'no_address'
        WHEN regexp_full_match(column_name, 'quantity|.*_(amount|price|discount|coupon|fee|due)')
            AND NOT regexp_full_match(replace(cell, ',', ''), '([+-]?[0-9]{1,14})?') THEN 'bad_number'
    END AS problem,
    raw_value
FROM {{export_cells}}
QUALIFY problem IS NOT NULL
