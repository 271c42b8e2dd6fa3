SELECT
    sheet_row,
    coalesce(nullif(regexp_replace(
        COLUMNS(* EXCLUDE (sheet_row)), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), 'nan'), '')
FROM product_options
