SELECT delivery_id, activity_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN start_date IS NULL THEN 'bad_start'
            WHEN delivery_id IN (SELECT delivery_id FROM current_deliveries) THEN 'current'
            ELSE 'superseded' END AS status
FROM deliveries
