WITH plays AS (
    SELECT date_trunc('month', epoch_ms(ts))::DATE AS month_start, userid, artist
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE userid IS NOT NULL AND artist IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
        AND lower(trim(level, ' ')) = 'paid'
), weighted AS (
    SELECT
        *,
        1 / count(*) OVER (PARTITION BY month_start) AS pooled,
        1 / count(*) OVER (PARTITION BY month_start, userid)
            / count(DISTINCT userid) OVER (PARTITION BY month_start) AS personal
    FROM plays
)
SELECT
    month_start, artist, count(*) AS plays, sum(pooled) AS pooled_share,
    sum(personal) AS subscriber_share
FROM weighted
GROUP BY ALL
