-- Each watering once, with its plant's category.
SELECT DISTINCT w.*, plant_category_id FROM watering_histories w LEFT JOIN plants p ON p.id = w.plant_id
