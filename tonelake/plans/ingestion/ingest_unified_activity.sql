SELECT topic, msg_partition, msg_offset, event_time, sessionId, userId, page, success, artist, song
FROM {{wide_events}}
