SELECT activity_id, CASE WHEN id IS NULL THEN 'backdated' ELSE 'edited' END AS reason,
       w.start_date AS stored_start, w.kilojoules AS stored_kilojoules,
       d.start_date AS delivered_start, d.kilojoules AS delivered_kilojoules
FROM current_deliveries d LEFT JOIN workouts w ON id = activity_id
WHERE d.start_date <= (FROM stored_cursor)
  AND (d.start_date, d.name, d.sport_type, d.kilojoules)
      IS DISTINCT FROM (w.start_date, w.name, w.sport_type, w.kilojoules)
UNION ALL
SELECT id, 'deleted', start_date, kilojoules, NULL, NULL
FROM workouts WHERE id IN (SELECT activity_id FROM activity_deletions)
