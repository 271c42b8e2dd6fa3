-- The cleaned options, with option_discount read as a number.
SELECT
    * EXCLUDE (bare),
    CASE WHEN bare = '' THEN 0 WHEN regexp_full_match(bare, '[+-]?[0-9]{1,14}') THEN bare::BIGINT END AS discount
FROM (SELECT *, replace(option_discount, ',', '') AS bare FROM {{cleaned_options}})
