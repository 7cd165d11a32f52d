SELECT channel, count(*) AS file_count, sum(len(elements))::BIGINT AS reading_count,
       sum(len(elements) - len(filled))::BIGINT AS null_count,
       count(*) FILTER (len(filled) = 0) AS hollow_files,
       count(*) FILTER (list_bool_or([regexp_matches(e, '^-?\d+[.eE]') FOR e IN filled]))
           AS decimal_files
FROM (SELECT *, [e FOR e IN elements IF json_type(e) <> 'NULL'] AS filled FROM file_members)
WHERE elements IS NOT NULL
GROUP BY channel
