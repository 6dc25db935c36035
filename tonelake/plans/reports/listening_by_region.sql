WITH plays AS (
    SELECT
        scope, if(scope <> 'total', l.state, NULL) AS state,
        if(scope = 'city', l.city, NULL) AS city, userid, artist, duration
    FROM (
        SELECT *, unnest(['city', 'state', 'total']) AS scope
        FROM (SELECT DISTINCT * FROM listen_events)
    ) AS l
), counted AS (
    SELECT *, count(artist) OVER (PARTITION BY scope, state, city, artist) AS n FROM plays
)
SELECT
    scope, state, city, count(*) AS plays, count(DISTINCT userid) AS listeners,
    coalesce(sum(duration) FILTER (duration > 0 AND duration <= 86400), 0) / 3600 AS listen_hours,
    first(artist ORDER BY n DESC, artist) AS top_artist
FROM counted
GROUP BY ALL
