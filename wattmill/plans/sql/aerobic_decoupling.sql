WITH halves AS (
    SELECT *, 2 * time <= min(time) OVER workout + max(time) OVER workout AS early
    FROM samples
    WHERE time IS NOT NULL AND watts BETWEEN 1 AND 1000 AND heartrate BETWEEN 1 AND 210
    WINDOW workout AS (PARTITION BY activity_id)
    QUALIFY max(time) OVER workout - min(time) OVER workout >= 600
)
SELECT activity_id, count(*) AS sample_count,
       sum(watts) FILTER (early) / sum(heartrate) FILTER (early) AS first_efficiency,
       sum(watts) FILTER (NOT early) / sum(heartrate) FILTER (NOT early) AS second_efficiency,
       second_efficiency / first_efficiency AS retention, avg(temp) AS mean_temp
FROM halves GROUP BY activity_id
