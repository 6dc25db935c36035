WITH members AS (
    SELECT userid, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
    FROM page_view_events
    WHERE userid IS NOT NULL AND registration BETWEEN 0 AND 253402300799999
    GROUP BY userid
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL
), active AS (
    SELECT DISTINCT
        userid,
        CASE WHEN ts BETWEEN 0 AND 253402300799999
            THEN date_trunc('week', epoch_ms(ts))::DATE END AS week
    FROM page_view_events
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM members JOIN active USING (userid) JOIN sizes USING (cohort_week)
WHERE week >= cohort_week
GROUP BY cohort_week, week, cohort_users
