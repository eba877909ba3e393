WITH keyed AS (SELECT kind, id, dense_rank() OVER (ORDER BY user_id, plant_name) AS pair FROM named_activities)
SELECT coalesce(o.id, -1) AS my_plant_id, coalesce(p.id, -1) AS planting_history_id,
    coalesce(w.id, -1) AS watering_history_id, activity_totals.*
FROM (SELECT * FROM keyed WHERE kind = 'owned') o
FULL JOIN (SELECT * FROM keyed WHERE kind = 'planting') p USING (pair)
FULL JOIN (SELECT * FROM keyed WHERE kind = 'watering') w USING (pair)
JOIN activity_totals ON true
