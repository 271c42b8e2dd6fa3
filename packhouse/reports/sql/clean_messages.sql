SELECT
    src_file,
    src_row,
    trim(regexp_replace(spaced, '[^a-z0-9 ]', '', 'g')) AS ascii_text,
    trim(regexp_replace(spaced, '[^a-z0-9 가-힣]', '', 'g')) AS hangul_text
FROM (SELECT *, regexp_replace(lower(message), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g') AS spaced FROM store_deliveries)
