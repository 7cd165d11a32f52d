SELECT activity_id AS id, start_date, name, sport_type, kilojoules, athlete_id
FROM current_deliveries WHERE start_date > (FROM stored_cursor)
