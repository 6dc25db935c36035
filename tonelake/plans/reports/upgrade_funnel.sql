WITH views AS (
    SELECT sessionid, ts, page FROM page_view_events
    WHERE sessionid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
), adverts AS (
    SELECT sessionid, min(ts) AS advert FROM views WHERE page = 'Roll Advert' GROUP BY ALL
), offers AS (
    SELECT *, (
        SELECT min(ts) FROM views
        WHERE sessionid = adverts.sessionid AND page = 'Upgrade' AND ts > advert
    ) AS offer
    FROM adverts
), outcomes AS (
    SELECT *, EXISTS (
        FROM views WHERE sessionid = offers.sessionid AND page = 'Submit Upgrade' AND ts > offer
    ) AS converted
    FROM offers
)
SELECT
    epoch_ms(advert)::DATE AS event_date, count(*) AS n_advert, count(offer) AS n_offer,
    count(*) FILTER (converted) AS n_converted, n_converted / n_advert AS conversion_rate
FROM outcomes
GROUP BY event_date
