WITH usable AS (
    SELECT topic, userId AS userid, sessionId AS sessionid, ts, success
    FROM {{decoded_events}}
    WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
)
SELECT
    login.userid, login.sessionid, login.ts AS login_ts, count(DISTINCT play.ts) AS n_listens,
    min(play.ts) - login.ts AS wait_ms
FROM usable AS login
LEFT JOIN usable AS play
    ON play.topic = 'listen_events' AND play.userid = login.userid
    AND play.sessionid = login.sessionid AND play.ts BETWEEN login.ts AND login.ts + 600000
WHERE login.topic = 'auth_events' AND login.success
GROUP BY login.userid, login.sessionid, login.ts
