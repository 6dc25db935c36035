WITH observations AS (
    SELECT userid, ts, max(lower(trim(level, ' '))) AS seen
    FROM (SELECT * FROM page_view_events UNION ALL SELECT * FROM status_change_events)
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
        AND lower(trim(level, ' ')) IN ('free', 'paid')
    GROUP BY ALL
), starts AS (
    SELECT * FROM observations
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT
    userid, (row_number() OVER life)::INT AS version_no, seen AS level, ts AS from_ts,
    lead(ts) OVER life AS to_ts, lead(ts) OVER life IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY userid ORDER BY ts)
