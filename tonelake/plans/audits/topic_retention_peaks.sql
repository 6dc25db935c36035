WITH levels AS (
    SELECT
        topic, date_trunc('second', broker_time) AS second, count(*) OVER kept AS messages,
        sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) OVER kept
            AS size
    FROM {{message_texts}}
    WINDOW kept AS (PARTITION BY topic ORDER BY arrival_ms // 1000 RANGE 599 PRECEDING)
)
SELECT
    topic, max(messages) AS peak_messages, max(size)::BIGINT AS peak_bytes,
    first(second ORDER BY size DESC, second) AS peak_time
FROM levels
GROUP BY topic
