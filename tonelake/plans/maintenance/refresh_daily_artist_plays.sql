WITH plays AS (
    SELECT sessionid, iteminsession, ts, artist, bool_and(is_new) AS is_added
    FROM (
        SELECT sessionid, iteminsession, ts, artist, false AS is_new FROM listen_events
        UNION ALL
        SELECT sessionId, itemInSession, ts, artist, true
        FROM {{decoded_events}}
        WHERE topic = 'listen_events'
    )
    WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL AND artist IS NOT NULL
        AND ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
)
SELECT
    epoch_ms(ts)::DATE AS event_date, artist, count(*) AS plays,
    count(*) FILTER (is_added) AS plays_added
FROM plays
GROUP BY ALL
