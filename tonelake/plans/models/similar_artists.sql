WITH audiences AS (
    SELECT artist, userid, count(*) OVER (PARTITION BY artist) AS size
    FROM (SELECT DISTINCT artist, userid FROM listen_events)
    WHERE artist IS NOT NULL AND userid IS NOT NULL
), pairs AS (
    SELECT
        a.artist, b.artist AS other_artist, count(*) AS shared_listeners,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences AS a JOIN audiences AS b ON a.userid = b.userid AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.size, b.size
)
SELECT
    artist,
    row_number() OVER (
        PARTITION BY artist ORDER BY jaccard DESC, shared_listeners DESC, other_artist
    )::INT AS match_rank,
    other_artist, shared_listeners, jaccard
FROM pairs
QUALIFY match_rank <= 5
