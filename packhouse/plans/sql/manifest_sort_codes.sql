SELECT
    address,
    delivery_key,
    sku_names,
    coalesce(array_to_string([
        item[1]
        FOR item IN string_split(regexp_replace(sku_names, '[^가-힣a-zA-Z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), chr(10))
        IF regexp_matches(item, '[가-힣a-zA-Z0-9]')
    ], ''), '') AS sort_code
FROM {{shipping_manifest}}
