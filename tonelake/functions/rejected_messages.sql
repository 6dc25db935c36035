-- The feeds' messages that fail validation, each with the first reason that applies.
SELECT
    *,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN ts IS NULL AND json_type(doc, 'ts') <> 'NULL'
            OR sessionId IS NULL AND json_type(doc, 'sessionId') <> 'NULL'
            OR itemInSession IS NULL AND json_type(doc, 'itemInSession') <> 'NULL'
            OR lon IS NULL AND json_type(doc, 'lon') <> 'NULL'
            OR lat IS NULL AND json_type(doc, 'lat') <> 'NULL'
            OR userId IS NULL AND json_type(doc, 'userId') <> 'NULL'
            OR registration IS NULL AND json_type(doc, 'registration') <> 'NULL'
            OR topic <> 'auth_events' AND status IS NULL AND json_type(doc, 'status') <> 'NULL'
            OR topic IN ('auth_events', 'listen_events')
                AND success IS NULL AND json_type(doc, 'success') <> 'NULL'
            OR topic = 'listen_events'
                AND duration IS NULL AND json_type(doc, 'duration') <> 'NULL'
            THEN 'bad_field'
        WHEN event_time IS NULL THEN 'no_time'
    END AS reason
FROM {{decoded_events}}
WHERE reason IS NOT NULL
