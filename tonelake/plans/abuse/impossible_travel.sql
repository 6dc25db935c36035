WITH sightings AS (
    SELECT DISTINCT userid, ts, lat, lon
    FROM page_view_events
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), trips AS (
    SELECT
        userid, ts, ts - lag(ts) OVER trail AS elapsed,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(lat - lag(lat) OVER trail) / 2) ** 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER trail))
                * sin(radians(lon - lag(lon) OVER trail) / 2) ** 2
        ))) AS km
    FROM sightings
    WINDOW trail AS (PARTITION BY userid ORDER BY ts, lat, lon)
)
SELECT userid, epoch_ms(ts)::DATE AS event_date, count(*) AS n_jumps, max(km) AS max_km
FROM trips
WHERE elapsed <= 1800000 AND km > 500
GROUP BY ALL
