WITH efforts AS (
    SELECT activity_id, sum(watts) OVER effort / 1200 AS mean_watts FROM powered_seconds
    WINDOW effort AS (PARTITION BY activity_id ORDER BY time RANGE 1199 PRECEDING)
    QUALIFY count(*) OVER effort = 1200
),
thresholds AS (
    SELECT DISTINCT ON (athlete_id)
           athlete_id, activity_id, floor(mean_watts * 0.95 + 0.5)::BIGINT AS threshold_watts
    FROM efforts JOIN workouts ON id = activity_id
    ORDER BY mean_watts DESC, start_date, activity_id
)
SELECT *, list_sort(list_distinct(
           [(threshold_watts * p + 50) // 100 FOR p IN [55, 75, 90, 105, 120, 150]]
       )) AS breaks
FROM thresholds WHERE threshold_watts > 0
