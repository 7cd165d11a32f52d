WITH bucketed AS (
    SELECT *, 100 * (time - min(time) OVER workout)
              // (max(time) OVER workout - min(time) OVER workout + 1) AS bucket
    FROM samples WHERE time IS NOT NULL WINDOW workout AS (PARTITION BY activity_id)
)
SELECT activity_id, bucket::INT AS bucket, min(time) AS first_time, max(time) AS last_time,
       count(*) AS sample_count, min(watts) AS min_watts, avg(watts) AS mean_watts,
       max(watts) AS max_watts, avg(heartrate) AS mean_heartrate
FROM bucketed GROUP BY ALL
