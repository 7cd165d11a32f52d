WITH imported AS (
    SELECT activity_id
    FROM channel_files JOIN json_objects ON text = body LEFT JOIN file_members USING (activity_id)
    GROUP BY activity_id
    HAVING count(channel) = count(elements) AND count(DISTINCT len(elements)) <= 1
),
typed AS (
    SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
           CASE WHEN json_type(element) IN numbers THEN element::DOUBLE END AS number,
           CASE WHEN json_array_length(element) = 2 AND json_type(element, '$[0]') IN numbers
                 AND json_type(element, '$[1]') IN numbers THEN element::DOUBLE[] END AS point
    FROM file_elements
),
further AS (
    SELECT activity_id, pos, max(number) FILTER (channel = 'distance') AS distance,
           max(number) FILTER (channel = 'grade_smooth') AS grade_smooth,
           max(point) FILTER (channel = 'latlng') AS latlng,
           count(*) FILTER (json_type(element) != 'NULL' AND channel NOT IN (
               'time', 'watts', 'heartrate', 'temp', 'cadence', 'velocity_smooth', 'altitude',
               'moving', 'distance', 'grade_smooth', 'latlng'
           )) AS other_count
    FROM typed GROUP BY activity_id, pos
),
stored AS (
    FROM file_rows JOIN further USING (activity_id, pos)
    UNION ALL BY NAME
    FROM samples ANTI JOIN imported USING (activity_id)
),
labels AS (
    SELECT series, breaks, list(zone ORDER BY zone_idx) AS names
    FROM zones JOIN default_breaks USING (series) GROUP BY series, breaks
)
SELECT activity_id, start_date + to_microseconds(trunc(time * 1000000)::BIGINT) AS ts,
       time, watts, heartrate, temp, cadence, velocity_smooth, altitude, moving,
       stored.distance, grade_smooth, latlng, coalesce(other_count, 0)::INT AS other_count,
       power.names[1 + list_sum([(b < watts)::INT FOR b IN power.breaks])::INT] AS power_zone,
       hr.names[1 + list_sum([(b < heartrate)::INT FOR b IN hr.breaks])::INT] AS hr_zone
FROM stored JOIN workouts ON id = activity_id, labels power, labels hr
WHERE power.series = 'power' AND hr.series = 'hr'
