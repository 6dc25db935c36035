SELECT
    date, hour,
    count(*) FILTER (broker_time < TIMESTAMP '2025-10-30') AS rows_first,
    count(*) FILTER (broker_time < TIMESTAMP '2025-10-30') AS rows_idle,
    count(*) AS rows_final
FROM {{decoded_events}}
WHERE topic = 'page_view_events'
GROUP BY ALL
