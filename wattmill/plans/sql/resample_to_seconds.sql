WITH seconds AS (
    SELECT activity_id, time AS taken, max(watts) AS power, max(heartrate) AS pulse,
           max(time) OVER (PARTITION BY activity_id) AS last
    FROM samples WHERE time IS NOT NULL GROUP BY activity_id, time
)
SELECT activity_id, taken + age AS time,
       arg_min(power, age) FILTER (power IS NOT NULL) AS watts,
       arg_min(pulse, age) FILTER (pulse IS NOT NULL) AS heartrate,
       min(age) = 0 AS recorded
FROM (SELECT *, unnest(range(11)) AS age FROM seconds)
WHERE taken + age <= last
GROUP BY ALL
HAVING watts IS NOT NULL OR heartrate IS NOT NULL
