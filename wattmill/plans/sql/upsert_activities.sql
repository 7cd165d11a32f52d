SELECT id, athlete_id, start_date, name, sport_type, kilojoules, 'kept' AS action
FROM workouts WHERE id NOT IN (SELECT activity_id FROM current_deliveries)
UNION ALL
SELECT activity_id, athlete_id, start_date, name, sport_type, kilojoules,
       CASE WHEN activity_id IN (SELECT id FROM workouts) THEN 'replaced' ELSE 'inserted' END
FROM current_deliveries
