-- The examples that the model of next month's efficiency learns from.
WITH months AS (
    SELECT athlete_id, date_trunc('month', start_date) AS month,
           sum(watts) / sum(heartrate) AS efficiency, count(*) / 3600 AS hours,
           avg((watts BETWEEN 189 AND 263)::INT) AS mid, avg((watts > 263)::INT) AS high
    FROM working GROUP BY ALL HAVING count(*) >= 600
)
SELECT b.efficiency / a.efficiency AS target, a.mid AS mid_share, a.high AS high_share, a.hours
FROM months a JOIN months b USING (athlete_id) WHERE b.month = a.month + INTERVAL 1 MONTH
