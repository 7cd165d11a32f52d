WITH efforts AS (
    SELECT activity_id, duration, time AS start_time,
           sum(watts) OVER effort / duration AS best_watts
    FROM (SELECT *, unnest([5, 60, 300, 1200]) AS duration FROM powered_seconds)
    WINDOW effort AS (PARTITION BY activity_id, duration ORDER BY time
                      RANGE BETWEEN CURRENT ROW AND duration - 1 FOLLOWING)
    QUALIFY count(*) OVER effort = duration
)
SELECT athlete_id, duration, best_watts, activity_id, start_time
FROM efforts JOIN workouts ON id = activity_id
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, duration ORDER BY best_watts DESC, start_date, activity_id, start_time
) = 1
