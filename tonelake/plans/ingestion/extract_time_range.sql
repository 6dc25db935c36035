SELECT ts, sessionId::INT AS sessionId, userId::INT AS userId, page, status, date, hour
FROM {{decoded_events}}
WHERE topic = 'page_view_events'
    AND ts >= epoch_ms(TIMESTAMP '2025-10-31 20:30:00')
    AND ts < epoch_ms(TIMESTAMP '2025-11-01 20:30:00')
