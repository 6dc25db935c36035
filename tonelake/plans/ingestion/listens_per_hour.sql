SELECT date, hour, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM {{decoded_events}}
WHERE topic = 'listen_events' AND date IS NOT NULL
GROUP BY ALL
