WITH keyed AS (
    SELECT
        lower(regexp_replace(trim(artist, ' '), ' +', ' ', 'g')) AS artist_key,
        lower(regexp_replace(trim(song, ' '), ' +', ' ', 'g')) AS song_key,
        artist, song, duration
    FROM listen_events
    WHERE artist_key <> '' AND song_key <> ''
), spellings AS (
    SELECT artist_key, song_key, artist, song, count(*) AS n FROM keyed GROUP BY ALL
), durations AS (
    SELECT artist_key, song_key, duration
    FROM keyed
    WHERE duration > 0 AND duration <= 86400
    GROUP BY artist_key, song_key, duration
    QUALIFY row_number() OVER (
        PARTITION BY artist_key, song_key ORDER BY count(*) DESC, duration
    ) = 1
)
SELECT
    artist_key, song_key,
    first(s.artist ORDER BY n DESC, s.artist, s.song) AS artist,
    first(s.song ORDER BY n DESC, s.artist, s.song) AS song,
    count(*) AS n_spellings, sum(n)::BIGINT AS n_rows, duration
FROM spellings AS s LEFT JOIN durations USING (artist_key, song_key)
GROUP BY ALL
