WITH gaps AS (
    SELECT userId AS userid, ts, page, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS gap
    FROM {{decoded_events}}
    WHERE topic = 'page_view_events' AND userId IS NOT NULL
        AND ts BETWEEN arrival_ms - 86400000 AND arrival_ms + 86400000
), runs AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS run
    FROM gaps
)
SELECT
    userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views,
    count(*) FILTER (page = 'NextSong') AS song_requests
FROM runs
GROUP BY userid, run
