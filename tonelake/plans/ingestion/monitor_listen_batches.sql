SELECT
    date_trunc('minute', broker_time) AS minute_start,
    count(*) AS n_rows,
    count(*) FILTER (
        coalesce(artist, song, auth, level, city, zip, state, userAgent) IS NULL
        AND coalesce(lastName, firstName, gender) IS NULL
        AND coalesce(duration, ts, sessionId, wide_item, lon, lat, userId, registration) IS NULL
    ) AS n_blank
FROM {{decoded_events}}
WHERE topic = 'listen_events'
GROUP BY ALL
