SELECT
    topic, msg_partition, msg_offset, broker_time, hex(msg_key) AS key_hex,
    octet_length(msg_value)::INT AS value_bytes, sha256(msg_value) AS value_sha256
FROM {{message_texts}}
