SELECT
    topic, date, hour, coalesce(date < '2025-10-29', false) AS expired, count(*) AS n_rows,
    count(DISTINCT userId) AS n_users,
    count(*) FILTER (date IS NULL OR date >= '2025-10-29') AS rows_left
FROM {{decoded_events}}
GROUP BY topic, date, hour
