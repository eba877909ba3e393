WITH counted AS (SELECT *, count(*) OVER (PARTITION BY plant_id) AS owners FROM ownerships)
SELECT a.plant_id AS plant_a, b.plant_id AS plant_b, count(*) AS shared_owners, a.owners AS owners_a,
    b.owners AS owners_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM ownerships) / (a.owners * b.owners) AS lift
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.plant_id < b.plant_id
GROUP BY a.plant_id, b.plant_id, a.owners, b.owners
HAVING count(*) >= 2
