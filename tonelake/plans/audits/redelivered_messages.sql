SELECT
    topic, sha256(msg_value) AS value_sha256, count(*) AS n_copies,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM {{message_texts}}
WHERE octet_length(msg_value) > 0
GROUP BY topic, msg_value
HAVING count(*) > 1
