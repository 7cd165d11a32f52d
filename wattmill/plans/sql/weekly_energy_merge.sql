WITH merged AS (
    SELECT id, athlete_id, start_date, kilojoules
    FROM workouts WHERE id NOT IN (SELECT activity_id FROM current_deliveries)
    UNION ALL
    SELECT activity_id, athlete_id, start_date, kilojoules FROM current_deliveries
),
states AS (
    SELECT id, athlete_id, start_date, kilojoules, false AS later FROM workouts
    UNION ALL
    SELECT *, true FROM merged WHERE id NOT IN (SELECT activity_id FROM activity_deletions)
)
SELECT athlete_id, date_trunc('week', start_date)::DATE AS week_start,
       count(*) FILTER (NOT later) AS count_before, count(*) FILTER (later) AS count_after,
       sum(kilojoules) FILTER (NOT later) AS energy_before,
       sum(kilojoules) FILTER (later) AS energy_after
FROM states GROUP BY ALL
