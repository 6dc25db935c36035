WITH steps AS (
    SELECT DISTINCT sessionid, ts, iteminsession, page
    FROM page_view_events
    WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL AND page IS NOT NULL
        AND ts BETWEEN 0 AND 253402300799999
), moves AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page, lead(ts) OVER visit - ts AS gap
    FROM steps
    WINDOW visit AS (PARTITION BY sessionid ORDER BY ts, iteminsession, page)
)
SELECT
    from_page, to_page, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability,
    median(gap::DOUBLE) AS median_gap_ms
FROM moves
GROUP BY from_page, to_page
