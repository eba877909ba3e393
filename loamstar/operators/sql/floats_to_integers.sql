SELECT * REPLACE (
    try_cast(trunc(height) AS BIGINT) AS height,
    try_cast(trunc(wide) AS BIGINT) AS wide
)
FROM plant_characteristics
