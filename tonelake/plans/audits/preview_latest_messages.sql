SELECT
    topic,
    row_number() OVER (
        PARTITION BY topic ORDER BY broker_time DESC, msg_partition, msg_offset DESC
    )::INT AS row_no,
    msg_partition, msg_offset, broker_time, key_text, value_text
FROM {{message_texts}}
QUALIFY row_no <= 20
