WITH totals AS (
    SELECT
        userid, count(*) AS plays,
        coalesce(sum(duration) FILTER (duration > 0 AND duration <= 86400), 0) AS listen_seconds
    FROM listen_events
    WHERE userid IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT userid, ts AS last_ts, artist AS last_artist, song AS last_song
    FROM listen_events
    WHERE artist IS NOT NULL AND song IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, artist DESC, song DESC) = 1
)
SELECT * FROM totals LEFT JOIN latest USING (userid)
