WITH seconds AS (
    SELECT athlete_id, activity_id, time,
           max(watts) FILTER (watts BETWEEN 0 AND 1000) AS power,
           max(heartrate) FILTER (heartrate BETWEEN 1 AND 210) AS pulse
    FROM timeline WHERE time IS NOT NULL GROUP BY ALL
)
SELECT a.athlete_id, lag_seconds, count(*) AS pair_count,
       CASE WHEN min(a.power) < max(a.power) AND min(b.pulse) < max(b.pulse)
            THEN corr(a.power, b.pulse) END AS correlation
FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50, 60]) AS lag_seconds FROM seconds) a
JOIN seconds b ON b.activity_id = a.activity_id AND b.time = a.time + lag_seconds
WHERE a.power IS NOT NULL AND b.pulse IS NOT NULL
GROUP BY ALL
