SELECT nullif(key_text, '') AS key, nullif(value_text, '') AS value
FROM {{message_texts}}
WHERE topic = 'listen_events'
