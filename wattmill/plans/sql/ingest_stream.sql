SELECT activity_id AS id, athlete_id, start_date, kilojoules, sample_count, watts_sum
FROM complete_workouts
