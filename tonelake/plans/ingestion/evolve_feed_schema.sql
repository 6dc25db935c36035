SELECT
    if(is_new, 2, 1) AS schema_version, ts,
    if(is_new, sessionId, try_cast(sessionId AS INT)) AS sessionId,
    if(is_new, userId, try_cast(userId AS INT)) AS userId,
    page, if(is_new, doc->>'network', NULL) AS network, date, hour
FROM (SELECT *, broker_time >= TIMESTAMP '2025-10-31' AS is_new FROM {{wide_events}})
WHERE topic = 'page_view_events'
