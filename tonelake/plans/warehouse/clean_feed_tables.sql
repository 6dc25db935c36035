WITH cased AS (
    SELECT
        * REPLACE (lower(level) AS level, lower(page) AS page, upper(state) AS state),
        lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0) AS is_placed
    FROM {{all_feeds}}
    WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), cleaned AS (
    SELECT
        feed, ts, sessionid, iteminsession, userid, registration, status, success,
        if(is_placed, lon, NULL) AS lon, if(is_placed, lat, NULL) AS lat,
        if(duration > 0 AND duration <= 86400, duration, NULL) AS duration,
        nullif(regexp_replace(trim(nfc_normalize(COLUMNS([
            'level', 'page', 'city', 'state', 'artist', 'song', 'zip', 'useragent', 'firstname',
            'lastname', 'gender', 'auth', 'method'
        ])), ' '), ' +', ' ', 'g'), '')
    FROM cased
), merged AS (
    SELECT *, count(*) AS n_copies FROM cleaned GROUP BY ALL
)
SELECT
    feed, ts, sessionid, iteminsession, userid, level, page, city, state, lon, lat, artist, song,
    duration, n_copies
FROM merged
