SELECT
    ts, sessionId AS sessionid, itemInSession AS iteminsession, userId AS userid, level, zip,
    artist, song, duration
FROM (
    SELECT DISTINCT
        ts, sessionId, level, itemInSession, city, zip, state, userAgent, lon, lat, userId,
        lastName, firstName, gender, registration, success, artist, song, duration, auth, page,
        method, status
    FROM {{decoded_events}}
    WHERE topic = 'listen_events' AND ts IS NOT NULL
)
