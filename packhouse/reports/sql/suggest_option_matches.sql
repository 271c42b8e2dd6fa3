-- DuckDB's own edit distance counts bytes, so the table of distances is filled in here, by code point.
WITH RECURSIVE unknown AS (
    SELECT product_id, option_name, option_id AS typed, count(*) AS line_count
    FROM {{valid_lines}}
    WHERE option_id NOT IN (SELECT option_id FROM {{cleaned_options}})
    GROUP BY ALL
),
candidates AS (SELECT * FROM unknown LEFT JOIN {{cleaned_options}} AS listed USING (product_id)),
distances (typed, option_id, done, costs) AS (
    SELECT DISTINCT typed, option_id, 0::BIGINT, range(length(option_id) + 1)
    FROM candidates
    WHERE option_id IS NOT NULL
    UNION ALL
    SELECT
        typed, option_id, done + 1,
        [list_min([cost + j - i FOR cost, i IN moved[:j]]) FOR j IN range(1, len(moved) + 1)]
    FROM (
        SELECT *, [done + 1] || [
            least(costs[j + 1] + 1, costs[j] + (typed[done + 1] <> option_id[j])::BIGINT) FOR j IN range(1, len(costs))
        ] AS moved
        FROM distances
        WHERE done < length(typed)
    )
)
SELECT
    product_id,
    option_name,
    line_count,
    option_id AS suggested_option_id,
    option_key AS suggested_option_key,
    costs[-1]::INTEGER AS distance
FROM candidates LEFT JOIN (FROM distances WHERE done = length(typed)) AS final USING (typed, option_id)
QUALIFY row_number() OVER (PARTITION BY product_id, option_name ORDER BY distance, sheet_row) = 1
