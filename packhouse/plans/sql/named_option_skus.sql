-- Each option_skus row with its SKU's name, and whether that name can be printed.
SELECT link.*, sku.sku_name, coalesce(regexp_matches(sku.sku_name, '[^\t-\r\x1c-\x1f\x85\pZ]'), false) AS named
FROM option_skus AS link
LEFT JOIN (SELECT * FROM skus QUALIFY row_number() OVER (PARTITION BY sku_key ORDER BY sheet_row) = 1) AS sku
    ON sku.sku_key = link.sku_key
