WITH copies AS (
    SELECT *, count(*) AS n FROM {{all_feeds}} GROUP BY ALL
), feeds (feed) AS (
    VALUES ('page_view_events'), ('listen_events'), ('auth_events'), ('status_change_events')
), totals AS (
    SELECT
        feed, sum(n) AS n_rows,
        sum(n) FILTER (ts IS NULL OR ts NOT BETWEEN 0 AND 253402300799999) AS bad_time,
        sum(n) FILTER (userid IS NULL) AS no_user,
        sum(n) FILTER (sessionid IS NULL) AS no_session,
        sum(n) FILTER (level NOT IN ('free', 'paid')) AS bad_level,
        sum(n) FILTER ((abs(lon) <= 180 AND abs(lat) <= 90) IS NOT TRUE) AS bad_position,
        sum(n) FILTER (ts < registration) AS before_registration,
        sum(n - 1) AS repeated
    FROM feeds LEFT JOIN copies USING (feed)
    GROUP BY feed
)
SELECT
    feed, rule_name, coalesce(n_rows, 0)::BIGINT AS n_rows,
    coalesce(failed, 0)::BIGINT AS n_failed
FROM totals UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (
    bad_time, no_user, no_session, bad_level, bad_position, before_registration, repeated
))
