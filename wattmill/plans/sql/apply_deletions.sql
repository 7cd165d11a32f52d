SELECT activity_id, deleted_at, stored IS NOT NULL AS had_record,
       had_record AND deleted_at IS NULL AS has_record,
       coalesce(sample_count, 0) AS samples_before,
       CASE WHEN deleted_at IS NULL THEN samples_before ELSE 0 END AS samples_after
FROM (SELECT id AS activity_id, true AS stored FROM workouts)
FULL JOIN (SELECT activity_id, count(*) AS sample_count FROM samples GROUP BY ALL)
    USING (activity_id)
FULL JOIN (SELECT activity_id, make_timestamp(epoch_us(min(deleted_at))) AS deleted_at
           FROM activity_deletions GROUP BY ALL) USING (activity_id)
