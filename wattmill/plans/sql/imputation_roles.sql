-- The workouts whose energy is predicted.
SELECT id AS activity_id,
       CASE WHEN kilojoules IS NULL THEN 'missing'
            WHEN device_watts THEN 'holdout'
            ELSE 'estimated' END AS role,
       kilojoules
FROM workouts WHERE role <> 'holdout' OR start_date >= TIMESTAMP '2025-05-19' ORDER BY id
