-- The feeds' messages with the ids that each feed declares: 32 bits everywhere but in listens.
SELECT * REPLACE (
    if(topic = 'listen_events', sessionId, try_cast(sessionId AS INT)) AS sessionId,
    if(topic = 'listen_events', userId, try_cast(userId AS INT)) AS userId
)
FROM {{wide_events}}
