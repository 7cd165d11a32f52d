SELECT delivery_id,
       CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.id' AS BIGINT) END AS record_id,
       CASE WHEN json_type(doc, '$.athlete.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.athlete.id' AS BIGINT) END AS owner_id,
       start_date, start_date_local, name, sport_type, kilojoules,
       CASE WHEN json_type(doc, '$.elapsed_time') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.elapsed_time' AS BIGINT) END AS elapsed_time,
       CASE WHEN json_type(doc, '$.device_watts') = 'BOOLEAN'
            THEN (doc ->> '$.device_watts')::BOOLEAN END AS device_watts,
       CASE WHEN json_type(doc, '$.start_latlng[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.start_latlng[0]')::DOUBLE END AS start_lat,
       CASE WHEN json_type(doc, '$.start_latlng[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.start_latlng[1]')::DOUBLE END AS start_lng,
       CASE WHEN json_type(doc, '$.map.summary_polyline') = 'VARCHAR'
            THEN doc ->> '$.map.summary_polyline' END AS summary_polyline
FROM readable_deliveries
