WITH songs AS (
    SELECT
        epoch_ms(ts)::DATE AS event_date, artist, song, count(*) AS plays,
        count(DISTINCT userid) AS listeners
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE artist IS NOT NULL AND song IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
)
SELECT
    event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY plays DESC, listeners DESC, artist, song
    )::INT AS chart_rank,
    artist, song, plays, listeners
FROM songs
QUALIFY chart_rank <= 10
