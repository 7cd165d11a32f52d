SELECT samples.* FROM samples JOIN workouts ON id = activity_id
WHERE start_date >= TIMESTAMP '2025-06-09'
