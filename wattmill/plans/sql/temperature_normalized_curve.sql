WITH months AS (
    SELECT athlete_id, date_trunc('month', start_date)::DATE AS month_start, count(*) AS n,
           avg(watts) AS w, avg(temp) AS t, avg(heartrate) AS h,
           n * var_pop(watts) + 1 AS ww, n * var_pop(temp) + 1 AS tt,
           n * covar_pop(watts, temp) AS wt,
           n * covar_pop(watts, heartrate) AS wh, n * covar_pop(temp, heartrate) AS th
    FROM working WHERE temp IS NOT NULL GROUP BY athlete_id, month_start HAVING n >= 300
),
fits AS (
    SELECT *, (wh * tt - th * wt) / (ww * tt - wt * wt) AS b,
           (th * ww - wh * wt) / (ww * tt - wt * wt) AS c,
           unnest([138, 188, 225, 263, 300, 375]) AS watts
    FROM months
)
SELECT athlete_id, month_start, watts, n AS sample_count,
       h + b * (watts - w) + c * (20 - t) AS heartrate_at_20,
       h + b * (watts - w) + c * (30 - t) AS heartrate_at_30
FROM fits
