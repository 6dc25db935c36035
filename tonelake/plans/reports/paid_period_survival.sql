WITH traffic AS (
    SELECT ts // 86400000 AS day, count(*)::DOUBLE AS views
    FROM page_view_events
    WHERE ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
), span AS (
    SELECT min(day) * 86400000 AS first_ms, (max(day) + 1) * 86400000 - 1 AS last_ms
    FROM traffic
    WHERE views * 10 >= (SELECT sum(views * views) / sum(views) FROM traffic)
), changes AS (
    SELECT DISTINCT userid, ts, lower(trim(page, ' ')) <> 'submit upgrade' AS ends, last_ms
    FROM status_change_events, span
    WHERE userid IS NOT NULL AND ts BETWEEN first_ms AND last_ms
        AND lower(trim(page, ' ')) IN ('submit upgrade', 'submit downgrade', 'submit cancel')
), periods AS (
    SELECT
        *,
        min(ts) FILTER (ends) OVER (life ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_ts
    FROM changes
    WINDOW life AS (PARTITION BY userid ORDER BY ts, ends)
    QUALIFY NOT ends AND lag(ends, 1, true) OVER life
), days AS (
    SELECT
        (coalesce(to_ts, last_ms) - ts) // 86400000 AS day_no, count(to_ts) AS n_ended,
        count(*) - count(to_ts) AS n_open
    FROM periods
    GROUP BY ALL
), risks AS (
    SELECT
        day_no, (sum(n_ended + n_open) OVER (ORDER BY day_no DESC))::BIGINT AS n_at_risk, n_ended,
        n_open
    FROM days
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (ORDER BY day_no) AS survival FROM risks
