SELECT id, text AS answer
FROM plant_faqs LEFT JOIN text_passes ON raw = answer AND NOT strip AND pass = 1
