-- Every text, and null, in each form that cleansing gives it.
WITH cleaned AS (
    SELECT raw,
        any_value(text) FILTER (pass = 1) AS once,
        any_value(text) FILTER (pass = 2) AS twice,
        any_value(text) FILTER (pass = 3) AS thrice
    FROM source_texts LEFT JOIN (SELECT * FROM text_passes WHERE strip) USING (raw)
    GROUP BY raw
)
SELECT raw, once, twice,
    coalesce(once, '-') AS extracted,
    if(once != '', twice, '-') AS modelled,
    if(twice != '', thrice, '-') AS appended,
    regexp_replace(modelled, '(?s) ?-.*', '') AS common_name,
    array_to_string(list_transform(
        regexp_extract_all(common_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS canonical,
    CASE WHEN regexp_full_match(once, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?')
        AND once NOT LIKE '0000%' THEN try_cast(once AS TIMESTAMP) END AS as_time
FROM cleaned
