WITH states AS (
    SELECT activity_id, time, watts, false AS later FROM samples
    UNION ALL
    SELECT activity_id, time, watts, true
    FROM refetched_store ANTI JOIN activity_deletions USING (activity_id)
)
SELECT athlete_id, date_trunc('week', start_date + to_seconds(time))::DATE AS week_start,
       len([b FOR b IN [-1, 138, 188, 225, 263, 300, 375, 1000] IF b < watts])::INT AS zone_idx,
       count(*) FILTER (NOT later) AS seconds_before, count(*) FILTER (later) AS seconds_after
FROM states JOIN workouts ON id = activity_id
WHERE time IS NOT NULL AND watts IS NOT NULL
GROUP BY ALL
