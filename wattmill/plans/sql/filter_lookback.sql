SELECT id, athlete_id, start_date, kilojoules
FROM workouts WHERE start_date >= TIMESTAMP '2024-12-30'
