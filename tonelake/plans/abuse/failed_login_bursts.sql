WITH attempts AS (
    SELECT DISTINCT userid, ts, success FROM auth_events
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap
    FROM attempts
    WHERE NOT success
), runs AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY userid ORDER BY ts) AS run FROM gaps
), bursts AS (
    SELECT userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_failures
    FROM runs
    GROUP BY userid, run
    HAVING count(*) >= 5
)
SELECT *, EXISTS (
    FROM attempts WHERE userid = bursts.userid AND success AND ts BETWEEN end_ts AND end_ts + 300000
) AS then_succeeded
FROM bursts
