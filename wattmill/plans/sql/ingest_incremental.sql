SELECT id, athlete_id, start_date, kilojoules, ingested,
       count(activity_id) AS sample_count, sum(watts)::BIGINT AS watts_sum
FROM ingested_records LEFT JOIN ingested_samples ON id = activity_id
GROUP BY ALL
