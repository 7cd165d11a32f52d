WITH cursors AS (
    SELECT athlete_id, coalesce(max(start_date), TIMESTAMP '2024-01-01') AS cursor_before
    FROM (SELECT athlete_id, start_date FROM workouts
          UNION ALL SELECT athlete_id, NULL FROM activity_feed)
    GROUP BY ALL
)
SELECT c.athlete_id, cursor_before, count(activity_id) AS ingested_count,
       coalesce(sum(w.sample_count), 0)::BIGINT AS sample_count,
       coalesce(max(start_date), cursor_before) AS cursor_after
FROM cursors c
LEFT JOIN complete_workouts w ON w.athlete_id = c.athlete_id AND start_date > cursor_before
GROUP BY c.athlete_id, cursor_before
