SELECT
    epoch_ms(ts // 600000 * 600000) AS window_start, count(*) AS n_requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_errors, n_errors / n_requests AS error_rate
FROM {{decoded_events}}
WHERE topic = 'page_view_events' AND status IS NOT NULL
    AND ts BETWEEN arrival_ms - 3600000 AND arrival_ms + 3600000
GROUP BY window_start
HAVING n_errors >= 2 AND n_errors * 20 >= n_requests
