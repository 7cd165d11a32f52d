SELECT athlete_id, date_trunc('week', start_date)::DATE AS week_start,
       count(*) AS activity_count, sum(kilojoules) AS energy
FROM current_deliveries GROUP BY ALL
