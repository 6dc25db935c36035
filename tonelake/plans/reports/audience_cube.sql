WITH plays AS (
    SELECT
        coalesce(nullif(lower(trim(level, ' ')), ''), 'unknown') AS level,
        coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS gender,
        coalesce(
            nullif(lower(trim(regexp_extract(useragent, '\(([^;)]*)', 1), ' ')), ''), 'unknown'
        ) AS platform,
        userid
    FROM (SELECT DISTINCT * FROM listen_events)
)
SELECT
    level, gender, platform, count(*) AS plays, count(DISTINCT userid) AS listeners,
    count(*) / (SELECT count(*) FROM plays) AS play_share
FROM plays
GROUP BY CUBE (level, gender, platform)
HAVING count(*) > 0
