WITH views AS (
    SELECT userid, ts, firstname, lastname, gender, level, city, state, registration
    FROM page_view_events
    UNION ALL
    SELECT userId, ts, firstName, lastName, gender, level, city, state, registration
    FROM {{decoded_events}}
    WHERE topic = 'page_view_events'
)
SELECT
    userid,
    last(v.firstname ORDER BY v.firstname IS NOT NULL, ts, v.firstname) AS firstname,
    last(v.lastname ORDER BY v.lastname IS NOT NULL, ts, v.lastname) AS lastname,
    last(v.gender ORDER BY v.gender IS NOT NULL, ts, v.gender) AS gender,
    last(v.level ORDER BY v.level IS NOT NULL, ts, v.level) AS level,
    last(v.city ORDER BY v.city IS NOT NULL, ts, v.city) AS city,
    last(v.state ORDER BY v.state IS NOT NULL, ts, v.state) AS state,
    last(v.registration ORDER BY v.registration IS NOT NULL, ts, v.registration) AS registration,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM views AS v
WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
GROUP BY userid
