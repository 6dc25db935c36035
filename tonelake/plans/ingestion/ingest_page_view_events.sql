SELECT
    ts, sessionId::INT AS sessionId, page, auth, method, status, level, itemInSession, city, zip,
    state, userAgent, lon, lat, userId::INT AS userId, lastName, firstName, gender, registration,
    event_time, date, hour
FROM {{decoded_events}}
WHERE topic = 'page_view_events'
