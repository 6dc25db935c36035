SELECT
    artist, song, duration::FLOAT AS duration, ts, sessionId, auth, level,
    wide_item AS itemInSession, city, zip, state, userAgent, lon::FLOAT AS lon, lat::FLOAT AS lat,
    userId, lastName, firstName, gender, registration
FROM {{decoded_events}}
WHERE topic = 'listen_events' AND broker_time >= TIMESTAMP '2025-10-30'
