-- Cars with a known, named model.
SELECT c.id AS car_id, c.model_id, m.name_en
FROM cars c JOIN car_models m ON c.model_id = m.id
WHERE c.id IS NOT NULL AND c.model_id IS NOT NULL AND m.name_en IS NOT NULL
