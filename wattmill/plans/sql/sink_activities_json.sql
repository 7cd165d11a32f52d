SELECT id, athlete_id, start_date, start_date_local, name, kilojoules, device_watts, start_latlng,
       workouts.map.summary_polyline, 55 AS field_count
FROM workouts
