-- NaN is tested as text, because DuckDB can rule it out from Parquet statistics that omit it.
SELECT * REPLACE (
    coalesce(plant_id, 0) AS plant_id,
    if(height::VARCHAR NOT LIKE '%nan', height, 0) AS height,
    if(wide::VARCHAR NOT LIKE '%nan', wide, 0) AS wide
)
FROM plant_characteristics
