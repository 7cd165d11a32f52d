SELECT activity_id, count(*) AS seconds, count(*) / 3600 AS hours FROM samples GROUP BY ALL
