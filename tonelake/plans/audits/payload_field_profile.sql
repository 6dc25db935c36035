WITH sent AS (
    SELECT topic, broker_time, doc, unnest(json_keys(doc)) AS field FROM {{wide_events}}
)
SELECT
    topic, field,
    CASE json_type(doc, '/' || field)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_kind,
    count(*) AS n_messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field IN (
        'ts', 'sessionId', 'level', 'itemInSession', 'city', 'zip', 'state', 'userAgent', 'lon',
        'lat', 'userId', 'lastName', 'firstName', 'gender', 'registration'
    )
    OR field IN ('page', 'auth', 'method', 'status') AND topic <> 'auth_events'
    OR field = 'success' AND topic IN ('auth_events', 'listen_events')
    OR field IN ('artist', 'song', 'duration') AND topic = 'listen_events' AS declared
FROM sent
GROUP BY ALL
