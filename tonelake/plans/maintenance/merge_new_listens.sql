WITH past AS (
    SELECT sessionid, iteminsession, ts, userid, artist, song, duration, level, false AS is_new
    FROM listen_events
    QUALIFY row_number() OVER (
        PARTITION BY sessionid, iteminsession, ts
        ORDER BY userid NULLS LAST, artist NULLS LAST, song NULLS LAST, duration NULLS LAST,
            level NULLS LAST
    ) = 1
), arrived AS (
    SELECT sessionId, itemInSession, ts, userId, artist, song, duration, level, true AS is_new
    FROM {{decoded_events}}
    WHERE topic = 'listen_events'
    QUALIFY row_number() OVER (
        PARTITION BY sessionId, itemInSession, ts
        ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT
    * EXCLUDE (is_new),
    CASE WHEN count(*) OVER listen = 2 THEN 'replaced' WHEN is_new THEN 'inserted' ELSE 'kept' END
        AS origin
FROM (SELECT * FROM past UNION ALL SELECT * FROM arrived)
WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL AND ts IS NOT NULL
WINDOW listen AS (PARTITION BY sessionid, iteminsession, ts)
QUALIFY is_new = max(is_new) OVER listen
