SELECT activity_id, rewritten, count(*) AS sample_count, sum(time)::BIGINT AS time_sum,
       sum(watts)::BIGINT AS watts_sum, sum(heartrate)::BIGINT AS heartrate_sum
FROM refetched_store GROUP BY ALL
