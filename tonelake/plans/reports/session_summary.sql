WITH views AS (
    SELECT DISTINCT * FROM page_view_events
    WHERE sessionid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), songs AS (
    SELECT sessionid, count(*) AS n
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
)
SELECT
    sessionid, min(ts) AS start_ts, max(ts) - min(ts) AS length_ms, count(*) AS page_views,
    count(*) FILTER (status >= 400) AS n_errors, count(DISTINCT userid) AS n_users,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page) FILTER (page IS NOT NULL)
        AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page) FILTER (page IS NOT NULL) AS exit_page,
    coalesce(max(n), 0) AS listens
FROM views LEFT JOIN songs USING (sessionid)
GROUP BY ALL
