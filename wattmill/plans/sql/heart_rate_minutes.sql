-- The minutes that the heart-rate model learns from or predicts.
SELECT activity_id, floor(time / 60)::BIGINT AS minute, avg(heartrate) AS actual,
       start_date < TIMESTAMP '2025-05-19' AS is_training
FROM working WHERE time IS NOT NULL GROUP BY ALL HAVING count(*) >= 30 ORDER BY ALL
