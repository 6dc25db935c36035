WITH steps AS (
    SELECT *, msg_offset - 1 - lag(msg_offset, 1, msg_offset - 1) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_offset
    ) AS missing
    FROM topic_messages
)
SELECT
    topic, msg_partition, count(*) AS n_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (missing > 0) AS n_gaps, sum(missing)::BIGINT AS n_missing,
    max(missing) AS longest_gap
FROM steps
GROUP BY ALL
