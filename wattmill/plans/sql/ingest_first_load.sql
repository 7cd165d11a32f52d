SELECT activity_id AS id, athlete_id, start_date, start_date_local, name, sport_type, kilojoules,
       sample_count, watts_sum, heartrate_sum
FROM complete_workouts WHERE start_date > TIMESTAMP '2024-01-01'
