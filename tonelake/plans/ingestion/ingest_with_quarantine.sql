SELECT topic, msg_partition, msg_offset, reason, octet_length(msg_value)::INT AS n_bytes
FROM {{rejected_messages}}
