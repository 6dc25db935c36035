-- One row per declared number or boolean of each rejected object, then one per repairable message.
WITH declared(field, kind, topics) AS (
    VALUES ('ts', 'time', '.*'), ('registration', 'long', '.*'), ('itemInSession', 'int', '.*'),
        ('lon', 'double', '.*'), ('lat', 'double', '.*'), ('duration', 'double', 'listen.*'),
        ('sessionId', 'long', 'listen.*'), ('sessionId', 'int', '(page|auth|status).*'),
        ('userId', 'long', 'listen.*'), ('userId', 'int', '(page|auth|status).*'),
        ('status', 'int', '(page|listen|status).*'), ('success', 'boolean', '(auth|listen).*')
), texts AS (
    SELECT
        topic, msg_partition, msg_offset, reason, field, nullif(doc->>field, '') AS text,
        regexp_extract(text, '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS numeral,
        try_cast(trunc(try_cast(numeral AS DECIMAL(38, 9))) AS BIGINT) AS number,
        CASE
            WHEN kind = 'time' AND abs(number // 1000 - arrival_ms) <= 604800000
                THEN (number // 1000)::VARCHAR
            WHEN kind = 'time' AND text ~ '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z'
                THEN epoch_ms(try_cast(text AS TIMESTAMP))::VARCHAR
            WHEN kind = 'time' THEN number::VARCHAR
            WHEN kind = 'long' AND text ~ '-?\d+' THEN number::VARCHAR
            WHEN kind = 'int' AND text ~ '-?\d+' THEN try_cast(number AS INT)::VARCHAR
            WHEN kind = 'double' AND isfinite(try_cast(numeral AS DOUBLE)) THEN numeral
            WHEN kind = 'boolean' AND text IN ('true', 'false') THEN text
        END AS fixed
    FROM {{rejected_messages}} JOIN declared ON regexp_full_match(topic, topics)
), messages AS (
    SELECT topic, msg_partition, msg_offset, reason, map(list(field), list(fixed)) AS fields
    FROM texts
    GROUP BY ALL
    HAVING count(fixed) = count(text)
)
SELECT
    topic, msg_partition, msg_offset, reason, fields['ts']::BIGINT AS ts,
    fields['sessionId']::BIGINT AS sessionid, fields['userId']::BIGINT AS userid,
    fields['status']::INT AS status, fields['success']::BOOLEAN AS success,
    fields['duration']::DOUBLE AS duration
FROM messages
WHERE ts BETWEEN -62135596800000 AND 253402300799999
