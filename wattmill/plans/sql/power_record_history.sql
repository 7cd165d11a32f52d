WITH efforts AS (
    SELECT activity_id, sum(watts) OVER effort / 300 AS mean_watts FROM powered_seconds
    WINDOW effort AS (PARTITION BY activity_id ORDER BY time RANGE 299 PRECEDING)
    QUALIFY count(*) OVER effort = 300
),
bests AS (
    SELECT athlete_id, activity_id, start_date, max(mean_watts) AS best_watts
    FROM efforts JOIN workouts ON id = activity_id GROUP BY ALL
)
SELECT athlete_id, row_number() OVER career::INT AS record_no, activity_id, start_date, best_watts,
       lag(best_watts) OVER career AS previous_watts
FROM bests b
WHERE NOT EXISTS (
    FROM bests a
    WHERE a.athlete_id = b.athlete_id AND a.best_watts >= b.best_watts
      AND (a.start_date, a.activity_id) < (b.start_date, b.activity_id)
)
WINDOW career AS (PARTITION BY athlete_id ORDER BY start_date, activity_id)
