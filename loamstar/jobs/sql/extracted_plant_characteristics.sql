-- The table plant_characteristics cleansed once and then typed.
-- NaN is tested as text, because DuckDB can rule it out from Parquet statistics that omit it.
SELECT * REPLACE (
    try_cast(trunc(height) AS BIGINT) AS height,
    try_cast(trunc(wide) AS BIGINT) AS wide
)
FROM (
    SELECT DISTINCT
        id,
        coalesce(plant_id, 0) AS plant_id,
        if(height::VARCHAR NOT LIKE '%nan', height, 0) AS height,
        (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.height_unit) AS height_unit,
        if(wide::VARCHAR NOT LIKE '%nan', wide, 0) AS wide,
        (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.wide_unit) AS wide_unit,
        (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.leaf_color) AS leaf_color
    FROM plant_characteristics t
)
