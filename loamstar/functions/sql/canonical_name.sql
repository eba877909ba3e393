SELECT id, name, canonical AS plant_name FROM plants JOIN text_forms ON raw IS NOT DISTINCT FROM name
