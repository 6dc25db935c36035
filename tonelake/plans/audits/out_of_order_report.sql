WITH timed AS (
    SELECT *, CASE WHEN ts BETWEEN 0 AND arrival_ms THEN ts END AS timed_ts FROM {{decoded_events}}
), lags AS (
    SELECT topic, broker_time,
        max(timed_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - timed_ts AS lag
    FROM timed
)
SELECT
    topic, broker_time::DATE AS arrival_date, count(*) AS n_messages, count(lag) AS n_timed,
    count(*) FILTER (lag > 0) AS n_behind, count(*) FILTER (lag > 60000) AS n_over_minute,
    count(*) FILTER (lag > 3600000) AS n_over_hour, count(*) FILTER (lag > 86400000) AS n_over_day,
    max(lag) AS max_lag_ms
FROM lags
GROUP BY ALL
