WITH taken AS (FROM working WHERE temp IS NOT NULL AND time IS NOT NULL),
careers AS (
    SELECT athlete_id, count(*) AS n, n * var_pop(watts) + 1 AS ww, n * var_pop(temp) + 1 AS tt,
           n * covar_pop(watts, temp) AS wt,
           n * covar_pop(watts, heartrate) AS wh, n * covar_pop(temp, heartrate) AS th
    FROM taken GROUP BY athlete_id HAVING n >= 300
),
fits AS (
    SELECT athlete_id, (wh * tt - th * wt) / (ww * tt - wt * wt) AS b,
           (th * ww - wh * wt) / (ww * tt - wt * wt) AS c
    FROM careers
),
weeks AS (
    SELECT athlete_id, week_start, count(*) AS sample_count, avg(heartrate) AS mean_heartrate,
           avg(heartrate - b * (watts - 200) - c * (temp - 20)) AS normalized_heartrate
    FROM taken JOIN fits USING (athlete_id) GROUP BY ALL
)
SELECT *,
       normalized_heartrate / nullif(first(normalized_heartrate) OVER career, 0) AS ratio_to_first
FROM weeks WINDOW career AS (PARTITION BY athlete_id ORDER BY week_start)
