SELECT
    topic, date, count(*) AS n_rows, count(DISTINCT userId) AS n_users,
    max(event_time) AS last_time
FROM {{decoded_events}}
GROUP BY ALL
