WITH plays AS (
    SELECT
        userid, artist, epoch_ms(ts)::DATE AS day,
        count(artist) OVER (PARTITION BY userid, artist) AS n
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY userid ORDER BY day)::INT AS run FROM plays
), measured AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY userid, run) AS run_days FROM runs
)
SELECT
    userid, count(*) AS plays, count(DISTINCT artist) AS n_artists,
    count(DISTINCT day)::INT AS active_days, first(artist ORDER BY n DESC, artist) AS top_artist,
    max(run_days)::INT AS longest_streak, first(day ORDER BY run_days DESC, day) AS streak_start
FROM measured
GROUP BY ALL
