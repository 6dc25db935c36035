WITH everything AS {{all_feeds}}, cancelled AS (
    SELECT userid FROM status_change_events WHERE page = 'Submit Cancel'
), sessions AS (
    SELECT sessionid FROM everything WHERE userid IN (FROM cancelled)
), judged AS (
    SELECT
        feed,
        CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN epoch_ms(ts)::DATE END AS event_date,
        (userid IN (FROM cancelled) OR userid IS NULL AND sessionid IN (FROM sessions)) IS TRUE
            AS is_removed
    FROM everything
)
SELECT
    feed, event_date, count(*) FILTER (is_removed) AS rows_removed,
    count(*) FILTER (NOT is_removed) AS rows_kept
FROM judged
GROUP BY ALL
