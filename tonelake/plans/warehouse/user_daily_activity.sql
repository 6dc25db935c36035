SELECT
    userid, epoch_ms(ts)::DATE AS event_date,
    count(*) FILTER (feed = 'page_view_events') AS page_views,
    count(*) FILTER (feed = 'listen_events') AS listens,
    count(*) FILTER (feed = 'status_change_events') AS status_changes,
    count(*) FILTER (feed = 'auth_events' AND success) AS logins_ok,
    count(*) FILTER (feed = 'auth_events' AND NOT success) AS logins_failed,
    coalesce(sum(duration) FILTER (duration > 0 AND duration <= 86400), 0) AS listen_seconds,
    count(DISTINCT sessionid) AS n_sessions
FROM (SELECT DISTINCT * FROM {{all_feeds}})
WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
GROUP BY ALL
