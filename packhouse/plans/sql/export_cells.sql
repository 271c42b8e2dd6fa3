-- Every cell of the five exports, raw and cleaned.
SELECT
    *,
    coalesce(nullif(regexp_replace(
        raw_value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), 'nan'), '') AS cell
FROM (
    SELECT '11st' AS platform, * FROM eleven_export
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, uploaded_at))))
    UNION ALL
    SELECT '네이버' AS platform, * FROM naver_export
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, uploaded_at))))
    UNION ALL
    SELECT '쿠팡' AS platform, * FROM coupang_export
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, uploaded_at))))
    UNION ALL
    SELECT '올웨이즈' AS platform, * FROM always_export
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, uploaded_at))))
    UNION ALL
    SELECT '옥션' AS platform, * FROM auction_export
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, uploaded_at))))
)
