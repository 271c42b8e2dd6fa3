SELECT
    sheet_row, recorded_at,
    coalesce(nullif(regexp_replace(
        COLUMNS(* EXCLUDE (sheet_row, recorded_at)), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), 'nan'), '')
FROM store_customers
