WITH hard AS (
    SELECT *, time - row_number() OVER (PARTITION BY activity_id ORDER BY time) AS run
    FROM powered_seconds WHERE watts > 263
)
SELECT activity_id, row_number() OVER workout::INT AS effort_no, min(time) AS start_time,
       count(*) AS seconds, avg(watts) AS mean_watts, max(watts) AS max_watts,
       min(time) - lag(max(time)) OVER workout - 1 AS rest_seconds
FROM hard GROUP BY activity_id, run HAVING count(*) >= 30
WINDOW workout AS (PARTITION BY activity_id ORDER BY min(time))
