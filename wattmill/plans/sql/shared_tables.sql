-- Definitions that several specifications use. Times are UTC without a zone.
WITH
workouts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(start_date)) AS start_date),
           date_trunc('week', make_timestamp(epoch_us(activities.start_date)))::DATE AS start_week
    FROM activities
),
stored_cursor AS (
    SELECT coalesce(max(start_date), TIMESTAMP '2024-01-01') AS cursor_ts FROM workouts
),
default_breaks(series, breaks) AS (
    VALUES ('power', [-1, 138, 188, 225, 263, 300, 375, 1000]), ('hr', [0, 106, 140, 157, 174, 210])
),
zones AS (
    SELECT series, i::INT AS zone_idx,
           format('({}, {}]', coalesce(breaks[i]::VARCHAR, '-inf'),
                  coalesce(breaks[i + 1]::VARCHAR, 'inf')) AS zone,
           coalesce(breaks[i]::DOUBLE, '-inf'::DOUBLE) AS zone_lower
    FROM default_breaks, unnest(range(len(breaks) + 1)) AS numbers(i)
),
zoned_samples AS (
    SELECT *,
           list_sum([(b < watts)::INT FOR b IN [-1, 138, 188, 225, 263, 300, 375, 1000]])::INT
               AS power_idx,
           list_sum([(b < heartrate)::INT FOR b IN [0, 106, 140, 157, 174, 210]])::INT AS hr_idx
    FROM samples
),
timeline AS (
    SELECT s.*, w.athlete_id, w.start_date,
           w.start_date + to_seconds(s.time) AS ts,
           date_trunc('week', ts)::DATE AS week_start
    FROM zoned_samples s JOIN workouts w ON w.id = s.activity_id
),
working AS (
    FROM timeline WHERE watts BETWEEN 1 AND 1000 AND heartrate BETWEEN 1 AND 210
),
readings AS (
    SELECT *, 'power' AS series, power_idx AS zone_idx, watts AS reading
    FROM timeline WHERE ts IS NOT NULL AND watts IS NOT NULL
    UNION ALL
    SELECT *, 'hr', hr_idx, heartrate FROM timeline WHERE ts IS NOT NULL AND heartrate IS NOT NULL
),
published_histogram AS (
    SELECT series, week_start, zone_idx, zone, zone_lower,
           count(*) AS seconds, count(*) / 3600 AS hours
    FROM readings JOIN zones USING (series, zone_idx)
    WHERE start_date >= TIMESTAMP '2024-12-30'
    GROUP BY ALL
),
latest_histogram AS (
    SELECT series, week_start, zone_idx, zone, count(*) AS seconds, count(*) / 3600 AS hours
    FROM readings JOIN zones USING (series, zone_idx)
    WHERE start_date >= TIMESTAMP '2025-06-09'
    GROUP BY series, week_start, zone_idx, zone
    QUALIFY week_start = max(week_start) FILTER (series = 'power') OVER ()
),
rounded_energy AS (
    SELECT athlete_id, start_week AS week_start, round(sum(kilojoules), 3) AS energy
    FROM workouts WHERE kilojoules IS NOT NULL GROUP BY ALL
),
powered_seconds AS (
    SELECT activity_id, time, max(watts) AS watts
    FROM samples WHERE time IS NOT NULL AND watts IS NOT NULL GROUP BY ALL
),
-- DuckDB's JSON reader also takes trailing commas, NaN and infinities, which are not JSON.
json_objects AS (
    SELECT DISTINCT text
    FROM (SELECT payload AS text FROM activity_feed UNION ALL SELECT body FROM channel_files)
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'),
                             '(?i),\s*[\]}]|nan|inf')
),
deliveries AS (
    SELECT delivery_id, activity_id, athlete_id, payload,
           make_timestamp(epoch_us(activity_feed.landed_at)) AS landed_at,
           text::JSON AS doc,
           CASE WHEN regexp_full_match(doc ->> 'start_date', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> 'start_date', '%Y-%m-%dT%H:%M:%SZ') END AS start_date,
           CASE WHEN regexp_full_match(doc ->> 'start_date_local',
                                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> 'start_date_local', '%Y-%m-%dT%H:%M:%SZ')
           END AS start_date_local,
           CASE json_type(doc, 'name') WHEN 'VARCHAR' THEN doc ->> 'name' END AS name,
           CASE json_type(doc, 'sport_type') WHEN 'VARCHAR' THEN doc ->> 'sport_type'
           END AS sport_type,
           CASE WHEN json_type(doc, 'kilojoules') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'kilojoules')::DOUBLE END AS kilojoules
    FROM activity_feed LEFT JOIN json_objects ON text = payload
),
readable_deliveries AS (
    FROM deliveries WHERE start_date IS NOT NULL
),
current_deliveries AS (
    FROM readable_deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY activity_id)
),
measured_bundles AS (
    SELECT *, [len(time), len(watts), len(heartrate), len(temp), len(cadence),
               len(velocity_smooth), len(altitude), len(moving)] AS lengths
    FROM channel_bundles
),
sound_bundles AS (
    SELECT *, coalesce(list_max(lengths), 0) AS length
    FROM measured_bundles WHERE list_min(lengths) IS NOT DISTINCT FROM list_max(lengths)
),
current_bundles AS (
    FROM sound_bundles QUALIFY bundle_id = max(bundle_id) OVER (PARTITION BY activity_id)
),
bundle_rows AS (
    SELECT bundle_id, unnest(range(length))::INT AS pos, activity_id,
           unnest(time) AS time, unnest(watts) AS watts, unnest(heartrate) AS heartrate,
           unnest(temp) AS temp, unnest(cadence) AS cadence,
           unnest(velocity_smooth) AS velocity_smooth, unnest(altitude) AS altitude,
           unnest(moving) AS moving
    FROM sound_bundles
),
fetched_samples AS (
    SELECT * EXCLUDE (bundle_id, pos) FROM bundle_rows SEMI JOIN current_bundles USING (bundle_id)
),
refetched_store AS (
    SELECT *, false AS rewritten FROM samples ANTI JOIN current_bundles USING (activity_id)
    UNION ALL
    SELECT *, true FROM fetched_samples
),
complete_workouts AS (
    SELECT d.*, length AS sample_count, list_sum(watts)::BIGINT AS watts_sum,
           list_sum(heartrate)::BIGINT AS heartrate_sum
    FROM current_deliveries d JOIN current_bundles USING (activity_id)
),
due_workouts AS (
    FROM complete_workouts WHERE start_date > (FROM stored_cursor)
),
ingested_records AS (
    SELECT id, athlete_id, start_date, kilojoules, false AS ingested
    FROM workouts WHERE id NOT IN (SELECT activity_id FROM due_workouts)
    UNION ALL
    SELECT activity_id, athlete_id, start_date, kilojoules, true FROM due_workouts
),
ingested_samples AS (
    FROM samples ANTI JOIN due_workouts USING (activity_id)
    UNION ALL
    FROM fetched_samples SEMI JOIN due_workouts USING (activity_id)
),
file_members AS (
    SELECT activity_id, member.key AS channel,
           CASE member.type WHEN 'ARRAY' THEN member.value::JSON[] END AS elements
    FROM channel_files JOIN json_objects ON text = body, json_each(text) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY activity_id, member.key)
),
file_elements AS (
    SELECT activity_id, channel, unnest(range(len(elements))) AS pos, unnest(elements) AS element
    FROM (
        FROM file_members
        WINDOW file AS (PARTITION BY activity_id)
        QUALIFY bool_and(elements IS NOT NULL) OVER file
            AND min(len(elements)) OVER file = max(len(elements)) OVER file
    )
),
file_rows AS (
    SELECT activity_id, pos,
           max(number) FILTER (channel = 'time') AS time,
           max(number) FILTER (channel = 'watts') AS watts,
           max(number) FILTER (channel = 'heartrate') AS heartrate,
           max(number) FILTER (channel = 'temp') AS temp,
           max(number) FILTER (channel = 'cadence') AS cadence,
           max(number) FILTER (channel = 'velocity_smooth') AS velocity_smooth,
           max(number) FILTER (channel = 'altitude') AS altitude,
           max(flag) FILTER (channel = 'moving') AS moving
    FROM (
        SELECT *,
               CASE WHEN json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN element::DOUBLE END AS number,
               CASE json_type(element) WHEN 'BOOLEAN' THEN element::BOOLEAN END AS flag
        FROM file_elements
    )
    GROUP BY activity_id, pos
)
