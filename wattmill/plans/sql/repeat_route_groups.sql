WITH RECURSIVE placed AS (
    SELECT id, athlete_id, kilojoules, [round(x * 100) FOR x IN start_latlng || end_latlng] AS cell
    FROM workouts
    WHERE len(start_latlng) = 2 AND len(end_latlng) = 2
      AND list_count(start_latlng || end_latlng) = 4
),
links AS (
    SELECT a.id, b.id AS other FROM placed a JOIN placed b USING (athlete_id)
    WHERE list_max([abs(a.cell[i] - b.cell[i]) FOR i IN [1, 2, 3, 4]]) <= 1
),
reached(id, origin) AS (
    SELECT id, id FROM placed
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS activity_id, athlete_id, route_id, count(*) OVER route AS route_size,
       kilojoules / nullif(avg(kilojoules) OVER route, 0) AS energy_ratio
FROM placed JOIN (SELECT id, min(origin) AS route_id FROM reached GROUP BY id) USING (id)
WINDOW route AS (PARTITION BY route_id)
