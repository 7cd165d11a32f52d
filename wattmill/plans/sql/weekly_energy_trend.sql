WITH calendar AS (
    SELECT athlete_id,
           unnest(generate_series(min(start_week), max(start_week), INTERVAL 7 DAYS))::DATE
               AS start_week
    FROM workouts GROUP BY athlete_id
),
weeks AS (
    SELECT athlete_id, start_week AS week_start, count(id) AS activity_count,
           coalesce(sum(kilojoules), 0) AS energy,
           sum((count(id) = 0)::INT) OVER (PARTITION BY athlete_id ORDER BY start_week) AS rests
    FROM calendar LEFT JOIN workouts USING (athlete_id, start_week)
    GROUP BY athlete_id, start_week
)
SELECT athlete_id, week_start, activity_count, energy,
       avg(energy) OVER (history ROWS 3 PRECEDING) AS mean_4_weeks,
       sum(energy) OVER history AS running_energy,
       sum((activity_count > 0)::INT) OVER (PARTITION BY athlete_id, rests ORDER BY week_start)::INT
           AS streak_weeks
FROM weeks WINDOW history AS (PARTITION BY athlete_id ORDER BY week_start)
