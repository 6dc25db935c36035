SELECT
    ts, sessionId, level, itemInSession, city, zip, state, userAgent, lon, lat, userId, lastName,
    firstName, gender, registration, success, artist, song, duration, auth, page, method, status,
    event_time, date, hour
FROM {{decoded_events}}
WHERE topic = 'listen_events'
