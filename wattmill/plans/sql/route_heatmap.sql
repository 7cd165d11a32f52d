WITH letters AS (
    SELECT id, place, ascii(route[place]) - 63 AS code
    FROM (SELECT id, map.summary_polyline AS route FROM workouts),
         unnest(range(1, length(route) + 1)) AS places(place)
    WHERE regexp_full_match(route, '([_-~]{0,5}[?-^][_-~]{0,5}[?-^])+')
),
numbered AS (
    SELECT *, count(*) FILTER (code < 32) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS number
    FROM letters
),
steps AS (
    SELECT id, number,
           list_reduce(list((code % 32)::BIGINT ORDER BY place DESC), lambda a, b: 32 * a + b)
               AS folded,
           CASE folded % 2 WHEN 0 THEN folded // 2 ELSE -(folded + 1) // 2 END AS step
    FROM numbered GROUP BY id, number
),
points AS (
    SELECT id, sum(step) FILTER (number % 2 = 0) OVER so_far AS lat,
           sum(step) FILTER (number % 2 = 1) OVER so_far AS lng
    FROM steps WINDOW so_far AS (PARTITION BY id ORDER BY number) QUALIFY number % 2 = 1
),
placed AS (
    SELECT *, count(*) OVER route AS route_points FROM points
    WINDOW route AS (PARTITION BY id)
    QUALIFY bool_and(abs(lat) <= 9000000 AND abs(lng) <= 18000000) OVER route
)
SELECT floor(lat / 100)::INT AS lat_cell, floor(lng / 100)::INT AS lng_cell,
       count(*) AS point_count, count(DISTINCT id) AS activity_count,
       count(DISTINCT athlete_id) AS athlete_count, sum(kilojoules / route_points) AS energy
FROM placed JOIN workouts USING (id) GROUP BY ALL
