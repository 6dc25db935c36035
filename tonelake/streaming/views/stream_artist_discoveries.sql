WITH pairs AS (
    SELECT userId AS userid, artist, min(ts) AS first_ts
    FROM {{decoded_events}}
    WHERE topic = 'listen_events' AND userId IS NOT NULL AND artist IS NOT NULL
        AND ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM listen_events WHERE userid = pairs.userid) AS is_new_user
FROM pairs
WHERE NOT EXISTS (FROM listen_events WHERE userid = pairs.userid AND artist = pairs.artist)
