WITH stepped AS (
    SELECT *, nullif(time - lag(time) OVER (PARTITION BY activity_id ORDER BY time), 0) AS step
    FROM samples
)
SELECT activity_id, count(*) AS sample_count, count(*) - count(time) AS untimed_count,
       count(DISTINCT time) AS second_count, count(*) FILTER (step > 1) AS gap_count,
       max(step) AS longest_step, count(*) - count(watts) AS null_watts,
       count(*) - count(heartrate) AS null_heartrate,
       count(*) FILTER (watts < 0 OR watts > 1000) AS odd_watts,
       count(*) FILTER (heartrate < 1 OR heartrate > 210) AS odd_heartrate
FROM stepped GROUP BY activity_id
