WITH months AS (
    SELECT date_trunc('month', start_date)::DATE AS month_start, count(*) AS record_count,
           count(COLUMNS(* EXCLUDE (start_week)))
    FROM workouts GROUP BY month_start
)
SELECT month_start, field, record_count, record_count - filled AS null_count,
       filled / record_count AS filled_share
FROM (UNPIVOT months ON COLUMNS(* EXCLUDE (month_start, record_count)) INTO NAME field VALUE filled)
