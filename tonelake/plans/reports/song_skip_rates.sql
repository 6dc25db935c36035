WITH plays AS (
    SELECT DISTINCT sessionid, ts, artist, song
    FROM listen_events
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        AND ts BETWEEN 0 AND 253402300799999
), timed AS (
    SELECT *, min(ts) OVER (
        PARTITION BY sessionid ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) - ts AS heard_ms
    FROM plays
)
SELECT
    artist, song, count(*) AS plays, count(heard_ms) AS n_followed,
    count(*) FILTER (heard_ms < 30000) AS n_skipped, n_skipped / nullif(n_followed, 0) AS skip_rate
FROM timed
GROUP BY artist, song
