-- DuckDB's levenshtein counts bytes, so one edit is spelled out in code points.
WITH typed AS (
    SELECT plant_name, lower(plant_name) AS a, count(*) AS plantings
    FROM named_activities WHERE kind = 'planting' AND plant_name != '' GROUP BY ALL
), listed AS (
    SELECT id, lower(plant_name) AS b FROM canonical_name WHERE plant_name != ''
), nearest AS (
    SELECT plant_name, id, if(a = b, 0, 1)::BIGINT AS distance
    FROM typed JOIN listed ON abs(length(a) - length(b)) <= 1 AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a) = 1)
    WHERE list_bool_or(list_transform(range(greatest(length(a), length(b))), lambda i:
        a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])))
    QUALIFY distance = min(distance) OVER (PARTITION BY plant_name)
)
SELECT plant_name, plantings, min(id) AS plant_id, min(distance) AS distance, count(id) AS candidates
FROM typed LEFT JOIN nearest USING (plant_name)
GROUP BY ALL
