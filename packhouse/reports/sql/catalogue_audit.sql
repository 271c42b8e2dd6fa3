WITH listed AS (SELECT * FROM {{priced_options}} WHERE option_id <> ''),
checked AS (
    SELECT 'product_options' AS table_name, sheet_row, unnest([
        if(sheet_row > min(sheet_row) OVER (PARTITION BY option_id), 'repeated_key', NULL),
        if(discount IS NULL, 'bad_discount', NULL),
        if(option_key IN (SELECT option_key FROM option_skus), NULL, 'no_skus')
    ]) AS problem
    FROM listed
    UNION ALL
    SELECT 'option_skus', sheet_row, unnest([
        if(
            option_key || sku_key IS NOT NULL AND sheet_row > min(sheet_row) OVER (PARTITION BY option_key, sku_key),
            'repeated_key',
            NULL
        ),
        if(option_key IN (SELECT option_key FROM listed), NULL, 'unknown_option'),
        if(sku_key IN (SELECT sku_key FROM skus), NULL, 'unknown_sku'),
        if(sku_units >= 1, NULL, 'bad_units')
    ])
    FROM option_skus
    UNION ALL
    SELECT 'skus', sheet_row, unnest([
        if(sku_key IS NOT NULL AND sheet_row > min(sheet_row) OVER (PARTITION BY sku_key), 'repeated_key', NULL),
        if(regexp_matches(sku_key, '[^\t-\r\x1c-\x1f\x85\pZ]'), NULL, 'blank_key'),
        if(regexp_matches(sku_name, '[^\t-\r\x1c-\x1f\x85\pZ]'), NULL, 'blank_name')
    ])
    FROM skus
)
SELECT * FROM checked WHERE problem IS NOT NULL
