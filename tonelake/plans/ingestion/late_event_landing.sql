SELECT
    date, hour, broker_time::DATE AS arrival_date, count(*) AS n_rows,
    count(*) FILTER (broker_time >= date_trunc('hour', event_time) + INTERVAL 1 HOUR) AS n_late
FROM {{decoded_events}}
WHERE topic = 'listen_events'
GROUP BY ALL
