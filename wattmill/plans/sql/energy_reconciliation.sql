WITH sampled AS (
    SELECT activity_id, coalesce(sum(watts) FILTER (watts > 0), 0) / 1000 AS sampled_kj
    FROM samples WHERE watts IS NOT NULL GROUP BY ALL
)
SELECT activity_id, athlete_id, kilojoules AS reported_kj, sampled_kj,
       CASE WHEN kilojoules > 0 THEN sampled_kj / kilojoules END AS ratio,
       CASE WHEN ratio IS NULL THEN 'unreported'
            WHEN round(ratio, 6) BETWEEN 0.9 AND 1.1 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM sampled JOIN workouts ON id = activity_id
