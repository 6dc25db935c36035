-- The feeds' messages decoded with all fields and 64-bit ids. A number or boolean is cast from its
-- JSON text, in which a string keeps its quotes and so fails the cast.
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS doc
    FROM {{message_texts}}
    WHERE topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
), fields AS (
    SELECT
        *,
        try_cast(regexp_extract((doc->'ts')::VARCHAR, '^-?\d+$') AS BIGINT) AS ts,
        try_cast(regexp_extract((doc->'sessionId')::VARCHAR, '^-?\d+$') AS BIGINT) AS sessionId,
        doc->>'level' AS level,
        try_cast(regexp_extract((doc->'itemInSession')::VARCHAR, '^-?\d+$') AS BIGINT) AS wide_item,
        try_cast(wide_item AS INT) AS itemInSession,
        doc->>'city' AS city,
        doc->>'zip' AS zip,
        doc->>'state' AS state,
        doc->>'userAgent' AS userAgent,
        try_cast((doc->'lon')::VARCHAR AS DOUBLE) AS lon,
        try_cast((doc->'lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast(regexp_extract((doc->'userId')::VARCHAR, '^-?\d+$') AS BIGINT) AS userId,
        doc->>'lastName' AS lastName,
        doc->>'firstName' AS firstName,
        doc->>'gender' AS gender,
        try_cast(regexp_extract((doc->'registration')::VARCHAR, '^-?\d+$') AS BIGINT)
            AS registration,
        CASE (doc->'success')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
        doc->>'artist' AS artist,
        doc->>'song' AS song,
        try_cast((doc->'duration')::VARCHAR AS DOUBLE) AS duration,
        doc->>'auth' AS auth,
        doc->>'page' AS page,
        doc->>'method' AS method,
        try_cast(regexp_extract((doc->'status')::VARCHAR, '^-?\d+$') AS INT) AS status
    FROM documents
)
SELECT
    *,
    CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp((ts - ts % 1000) * 1000) END AS event_time,
    strftime(event_time, '%Y-%m-%d') AS date,
    hour(event_time)::INT AS hour
FROM fields
