WITH hours AS (
    SELECT feed, ts // 3600000 AS hour, count(*) AS n
    FROM {{all_feeds}}
    WHERE ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
), normal AS (
    SELECT feed, hour FROM hours QUALIFY n * 10 >= avg(n) OVER (PARTITION BY feed)
), gaps AS (
    SELECT feed, hour + 1 AS first, lead(hour) OVER (PARTITION BY feed ORDER BY hour) AS after
    FROM normal
    QUALIFY after > first
)
SELECT
    gaps.feed, epoch_ms(first * 3600000) AS gap_start, epoch_ms(after * 3600000) AS gap_end,
    after - first AS n_hours, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM gaps LEFT JOIN hours ON hours.feed = gaps.feed AND hour >= first AND hour < after
GROUP BY ALL
