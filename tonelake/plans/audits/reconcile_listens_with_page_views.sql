WITH heard AS (
    SELECT DISTINCT sessionid, iteminsession, ts, true AS is_heard FROM listen_events
), asked AS (
    SELECT DISTINCT sessionid, iteminsession, ts, true AS is_asked
    FROM page_view_events
    WHERE page = 'NextSong' AND status = 200
)
SELECT
    date_trunc('hour', epoch_ms(ts)) AS hour_start,
    count(*) FILTER (is_heard AND is_asked) AS n_both,
    count(*) FILTER (is_asked IS NULL) AS n_listen_only,
    count(*) FILTER (is_heard IS NULL) AS n_view_only
FROM heard FULL JOIN asked USING (sessionid, iteminsession, ts)
WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
GROUP BY ALL
