WITH RECURSIVE edges AS (
    SELECT 'u' || user_id AS node, 'p' || plant_id AS neighbour FROM ownerships
    UNION ALL SELECT 'p' || plant_id, 'u' || user_id FROM ownerships
), nodes AS (
    SELECT node, count(*) AS degree, count(*) OVER () AS n FROM edges GROUP BY node
), scores AS (
    SELECT 0 AS step, node, degree, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, count(*), n, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT node[2:]::BIGINT AS plant_id, degree AS owners, score FROM scores WHERE step = 20 AND node LIKE 'p%'
