SELECT start_week, count(DISTINCT activity_id) AS activity_count, count(*) AS sample_count,
       sum(time)::BIGINT AS time_sum, sum(watts)::BIGINT AS watts_sum,
       sum(heartrate)::BIGINT AS heartrate_sum
FROM samples LEFT JOIN workouts ON id = activity_id GROUP BY ALL
