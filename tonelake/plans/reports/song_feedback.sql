WITH plays AS (
    SELECT
        sessionid, ts, artist, song,
        coalesce(max(duration) FILTER (duration > 0 AND duration <= 86400), 0) * 1000 AS length_ms
    FROM listen_events
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        AND ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
), playing AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY sessionid, ts ORDER BY artist DESC, song DESC) = 1
), reactions AS (
    SELECT DISTINCT sessionid, ts, page
    FROM page_view_events
    WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
        AND ts BETWEEN 0 AND 253402300799999
), credited AS (
    SELECT artist, song, page FROM reactions ASOF JOIN playing USING (sessionid, ts)
    WHERE reactions.ts - playing.ts <= length_ms + 60000
    UNION ALL SELECT artist, song, NULL FROM plays
)
SELECT
    artist, song, count(*) FILTER (page IS NULL) AS plays,
    count(*) FILTER (page = 'Thumbs Up') AS likes,
    count(*) FILTER (page = 'Thumbs Down') AS dislikes,
    count(*) FILTER (page = 'Add to Playlist') AS saves,
    likes / nullif(likes + dislikes, 0) AS approval
FROM credited
GROUP BY artist, song
