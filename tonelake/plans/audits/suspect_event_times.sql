WITH bounded AS (
    SELECT *, arrival_ms - 604800000 AS earliest, arrival_ms + 604800000 AS latest
    FROM {{wide_events}}
)
SELECT
    topic,
    CASE
        WHEN ts IS NULL THEN 'missing'
        WHEN ts::HUGEINT * 1000 BETWEEN earliest AND latest THEN 'in_seconds'
        WHEN ts BETWEEN earliest * 1000 AND latest * 1000 THEN 'in_microseconds'
        WHEN ts <= 0 THEN 'unset_clock'
        WHEN ts < earliest THEN 'far_past'
        ELSE 'far_future'
    END AS fault,
    count(*) AS n_messages, count(DISTINCT date_trunc('hour', event_time)) AS n_partitions,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM bounded
WHERE (ts BETWEEN earliest AND latest) IS NOT TRUE
GROUP BY ALL
