WITH ticks AS (
    SELECT bundle_id, unnest(time) AS tick, unnest(range(len(time))) AS pos FROM channel_bundles
),
steps_back AS (
    SELECT bundle_id FROM ticks QUALIFY tick < max(tick) OVER (PARTITION BY bundle_id ORDER BY pos)
)
SELECT bundle_id, activity_id, list_count(lengths)::INT AS channel_count,
       list_min(lengths)::INT AS min_length, list_max(lengths)::INT AS max_length,
       CASE WHEN min_length <> max_length THEN 'ragged'
            WHEN coalesce(max_length, 0) = 0 THEN 'empty'
            WHEN list_max(time) IS NULL THEN 'untimed'
            WHEN bundle_id IN (FROM steps_back) THEN 'unordered'
            ELSE 'ok' END AS status
FROM measured_bundles
