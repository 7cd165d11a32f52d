WITH rolling AS (
    SELECT activity_id, greatest(watts, 0) AS power,
           CASE WHEN count(*) OVER recent = 30 THEN avg(power) OVER recent END AS window_watts
    FROM powered_seconds
    WINDOW recent AS (PARTITION BY activity_id ORDER BY time RANGE 29 PRECEDING)
)
SELECT activity_id, count(window_watts) AS window_count, avg(power) AS mean_watts,
       pow(avg(pow(window_watts, 4)), 0.25) AS weighted_watts,
       weighted_watts / nullif(mean_watts, 0) AS variability
FROM rolling GROUP BY activity_id HAVING window_count > 0
