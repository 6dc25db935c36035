-- Messages with key and value as text. DuckDB marks invalid UTF-8 with a question mark, so real
-- question marks are set aside as U+E000 while those marks are turned into U+FFFD.
SELECT
    * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
    epoch_us(broker_time) // 1000 AS arrival_ms,
    coalesce(try(decode(msg_key)), translate(
        decode(replace(msg_key::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
        '?' || chr(57344), chr(65533) || '?')) AS key_text,
    coalesce(try(decode(msg_value)), translate(
        decode(replace(msg_value::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
        '?' || chr(57344), chr(65533) || '?')) AS value_text
FROM topic_messages
