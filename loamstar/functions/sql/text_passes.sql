-- Every text after 0 to 3 passes of stripping tags (where strip is set) and then decoding entities.
WITH RECURSIVE passes AS (
    SELECT raw, unnest([true, false]) AS strip, 0 AS pass, raw AS text FROM source_texts WHERE raw IS NOT NULL
    UNION ALL (
        WITH tokenized AS (
            SELECT raw, strip, pass, list_append(regexp_extract_all(
                if(strip, regexp_replace(text, '<[^>\n]*>', '', 'g'), text),
                '&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]+;?|&|[^&]+'), '') AS tokens
            FROM passes
            WHERE pass < if(strip, 3, 1)
        ), pieces AS (
            SELECT raw, strip, pass, place, token, CASE
                WHEN token ILIKE '&#x%' THEN coalesce(try_cast('0x' || rtrim(token[4:], ';') AS UINT32), 0)
                WHEN token LIKE '&#%' THEN coalesce(try_cast(rtrim(token[3:], ';') AS UINT32), 0)
            END AS code
            FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
        ), named AS (
            SELECT token, arg_max(meaning || token[length(name) + 2:], length(name)) AS meaning
            FROM (SELECT DISTINCT token FROM pieces WHERE code IS NULL AND token LIKE '&%')
            JOIN html_entities ON starts_with(token, '&' || name)
            GROUP BY token
        )
        SELECT raw, strip, pass + 1, string_agg(CASE
            WHEN code IS NULL THEN coalesce(named.meaning, token)
            WHEN remapped.meaning IS NOT NULL THEN remapped.meaning
            WHEN code BETWEEN 55296 AND 57343 OR code > 1114111 THEN chr(65533)
            WHEN code BETWEEN 64976 AND 65007 OR code % 65536 >= 65534 THEN ''
            ELSE chr(code::INTEGER)
        END, '' ORDER BY place)
        FROM pieces
        LEFT JOIN named USING (token)
        LEFT JOIN html_entities remapped ON remapped.name = '#' || code
        GROUP BY raw, strip, pass
    )
)
SELECT * FROM passes
