WITH keyed AS (
    SELECT
        topic, msg_partition, nullif(key_text, '') AS key,
        coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size,
        count(nullif(key_text, '')) OVER (PARTITION BY topic, msg_partition, key_text) AS n
    FROM {{message_texts}}
)
SELECT
    topic, msg_partition, count(*) AS n_messages, sum(size)::BIGINT AS n_bytes,
    first(key ORDER BY n DESC, key) AS top_key, nullif(max(n), 0) / count(*) AS top_key_share,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_factor
FROM keyed
GROUP BY topic, msg_partition
