WITH placed AS (
    SELECT epoch_ms((ts // 900000 - unnest([0, 1, 2, 3])) * 900000) AS window_start, artist
    FROM {{decoded_events}}
    WHERE topic = 'listen_events' AND artist IS NOT NULL
        AND ts BETWEEN arrival_ms - 3600000 AND arrival_ms + 3600000
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist)::INT AS chart_rank,
    artist, count(*) AS plays
FROM placed
GROUP BY window_start, artist
QUALIFY chart_rank <= 5
