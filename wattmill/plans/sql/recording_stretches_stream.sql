WITH stepped AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY activity_id ORDER BY time) > 60, false)
               AS after_pause
    FROM timeline WHERE time IS NOT NULL
),
numbered AS (
    SELECT *, sum(after_pause::INT) OVER (PARTITION BY activity_id ORDER BY time) AS stretch
    FROM stepped
)
SELECT activity_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS sample_count,
       avg(watts) AS mean_watts, max(heartrate) AS max_heartrate
FROM numbered GROUP BY activity_id, stretch
