WITH weeks AS (
    SELECT athlete_id, week_start, count(*) FILTER (heartrate <= 140) AS low,
           count(*) FILTER (heartrate > 140 AND heartrate <= 157) AS mid,
           count(*) FILTER (heartrate > 157) AS high
    FROM timeline WHERE ts IS NOT NULL AND heartrate > 0 GROUP BY ALL
)
SELECT athlete_id, week_start, low AS low_seconds, mid AS mid_seconds, high AS high_seconds,
       low / (low + mid + high) AS low_share,
       CASE WHEN low > high AND high > mid THEN 'polarized'
            WHEN low > mid AND mid >= high THEN 'pyramidal'
            WHEN mid >= greatest(low, high) THEN 'threshold'
            ELSE 'high_intensity' END AS pattern
FROM weeks
