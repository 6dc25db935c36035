SELECT
    event_time::DATE AS event_date,
    count(DISTINCT userId) AS active_users,
    count(*) FILTER (topic = 'page_view_events') AS page_views,
    count(*) FILTER (topic = 'listen_events') AS listens,
    count(*) FILTER (topic = 'auth_events') AS logins,
    count(*) FILTER (topic = 'status_change_events') AS status_changes,
    count(*) FILTER (topic = 'page_view_events' AND status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (topic = 'auth_events' AND NOT success) AS failed_logins,
    coalesce(
        sum(duration) FILTER (topic = 'listen_events' AND duration > 0 AND duration <= 86400), 0
    ) / 3600 AS listen_hours
FROM {{decoded_events}}
WHERE ts BETWEEN 0 AND 253402300799999
GROUP BY ALL
