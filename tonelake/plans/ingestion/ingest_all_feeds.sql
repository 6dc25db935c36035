SELECT topic, date, hour, count(*) AS n_rows, count(DISTINCT sessionId) AS n_sessions
FROM {{decoded_events}}
GROUP BY ALL
