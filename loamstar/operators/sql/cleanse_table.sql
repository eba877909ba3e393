SELECT * FROM extracted_plant_faqs
