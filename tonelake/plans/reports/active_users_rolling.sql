WITH active AS (
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day
    FROM (SELECT userid, ts FROM page_view_events UNION ALL SELECT userid, ts FROM listen_events)
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
)
SELECT
    event_date,
    count(DISTINCT userid) FILTER (day = event_date) AS users_1d,
    count(DISTINCT userid) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT userid) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
