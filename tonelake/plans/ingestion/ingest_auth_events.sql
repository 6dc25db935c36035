SELECT
    ts, sessionId::INT AS sessionId, level, itemInSession, city, zip, state, userAgent, lon, lat,
    userId::INT AS userId, lastName, firstName, gender, registration, success,
    event_time, date, hour
FROM {{decoded_events}}
WHERE topic = 'auth_events'
