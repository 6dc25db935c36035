WITH listens AS (
    SELECT DISTINCT userid, ts, lower(trim(level, ' ')) AS level
    FROM listen_events
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), changes AS (
    SELECT userid, ts AS change_ts, max(lower(trim(level, ' '))) AS change_level
    FROM status_change_events
    WHERE ts BETWEEN 0 AND 253402300799999 AND lower(trim(level, ' ')) IN ('free', 'paid')
    GROUP BY ALL
)
SELECT listens.*, change_ts, change_level, (level <> change_level) IS TRUE AS mismatch
FROM listens ASOF LEFT JOIN changes ON listens.userid = changes.userid AND ts >= change_ts
