WITH timed AS (
    SELECT CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp((ts - ts % 1000) * 1000) END AS event_time
    FROM listen_events
)
SELECT
    strftime(event_time, '%Y-%m-%d') AS date, hour(event_time)::INT AS hour, count(*) AS n_rows,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM timed
GROUP BY ALL
