WITH named AS (
    SELECT 'user' AS entity, modelled AS shared_name, id, name
    FROM users JOIN text_forms ON raw IS NOT DISTINCT FROM name
    UNION ALL
    SELECT 'plant', plant_name, id, name FROM canonical_name
)
SELECT *, count(*) OVER (PARTITION BY entity, shared_name) AS id_count FROM named QUALIFY id_count > 1
