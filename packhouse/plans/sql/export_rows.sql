-- The raw rows of all five exports. A column that a marketplace lacks is null.
SELECT '11st' AS platform, * FROM eleven_export
UNION ALL BY NAME SELECT '네이버' AS platform, * FROM naver_export
UNION ALL BY NAME SELECT '쿠팡' AS platform, * FROM coupang_export
UNION ALL BY NAME SELECT '올웨이즈' AS platform, * FROM always_export
UNION ALL BY NAME SELECT '옥션' AS platform, * FROM auction_export
