WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS list
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, unnest([list[start:start + 12] FOR start IN range(1, greatest(len(list) - 12, 1) + 1)]) AS terms
    FROM texts
    WHERE doc_id IS NULL AND len(list) > 0
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM runs
    JOIN (SELECT DISTINCT len(terms) AS size FROM windows) ON size <= len(run)
    JOIN windows ON run[1:size] = terms
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '') AS items
    FROM documents LEFT JOIN hit_words USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(list), 0) AS n_words, n_hit, n_items, sha256(items) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM hits JOIN texts USING (doc_id)
