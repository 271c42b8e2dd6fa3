SELECT
    platform, src_file, src_row, uploaded_at,
    coalesce(nullif(regexp_replace(
        COLUMNS(* EXCLUDE (platform, src_file, src_row, uploaded_at)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), 'nan'), '')
FROM {{export_rows}}
