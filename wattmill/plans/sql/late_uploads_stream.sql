WITH arrivals AS (
    SELECT activity_id, delivery_id, athlete_id, start_date,
           max(start_date) OVER (PARTITION BY athlete_id ORDER BY delivery_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_ts
    FROM readable_deliveries
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY activity_id)
)
SELECT *, date_diff('second', start_date, cursor_ts) AS behind_seconds,
       date_trunc('week', start_date)::DATE AS week_start
FROM arrivals WHERE start_date <= cursor_ts
