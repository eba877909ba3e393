SELECT id,
    array_to_string(list_transform(
        regexp_extract_all(plant_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS plant_name
FROM user_plant_histories
