WITH seconds AS (
    SELECT unnest(range(ts // 1000, ts // 1000 + ceil(duration)::BIGINT)) AS second
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE ts BETWEEN 0 AND 253402300799999 AND duration > 0 AND duration <= 86400
), load AS (
    SELECT epoch_ms(second * 1000) AS moment, count(*) AS playing FROM seconds GROUP BY second
)
SELECT
    date_trunc('hour', moment) AS hour_start, max(playing) AS peak_plays,
    first(moment ORDER BY playing DESC, moment) AS peak_time
FROM load
GROUP BY ALL
