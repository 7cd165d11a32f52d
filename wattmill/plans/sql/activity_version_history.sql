WITH marked AS (
    SELECT *, {'s': start_date, 'n': name, 't': sport_type, 'k': kilojoules} AS content,
           content IS DISTINCT FROM
               lag(content) OVER (PARTITION BY activity_id ORDER BY delivery_id) AS opens
    FROM readable_deliveries
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY activity_id ORDER BY delivery_id)::INT AS version
    FROM marked
),
versions AS (
    SELECT activity_id, version, start_date, name, sport_type, kilojoules,
           count(*) AS delivery_count, arg_min(landed_at, delivery_id) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY activity_id ORDER BY version) AS valid_to
FROM versions
