SELECT topic, date, hour, count(*) AS n_sent, count(*) AS n_landed, true AS is_complete
FROM {{decoded_events}}
GROUP BY ALL
