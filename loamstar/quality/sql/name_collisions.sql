SELECT entity, shared_name, id_count, count(DISTINCT [name]) AS spellings, list(id ORDER BY id) AS ids
FROM namesakes
GROUP BY ALL
