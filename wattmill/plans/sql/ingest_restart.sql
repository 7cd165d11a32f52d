SELECT phase,
       coalesce(max(start_date) FILTER (start_date < stop), TIMESTAMP '2024-01-01') AS cursor_ts,
       count(*) FILTER (start_date < stop) AS record_count,
       coalesce(sum(w.sample_count), 0)::BIGINT AS sample_count,
       coalesce(sum(w.sample_count) FILTER (start_date < stop), 0)::BIGINT AS visible_count,
       coalesce(sum(watts_sum) FILTER (start_date < stop), 0)::BIGINT AS visible_watts
FROM (VALUES ('stopped', TIMESTAMP '2025-06-30'), ('resumed', TIMESTAMP 'infinity')) p(phase, stop)
LEFT JOIN complete_workouts w ON start_date > TIMESTAMP '2024-01-01'
GROUP BY phase
