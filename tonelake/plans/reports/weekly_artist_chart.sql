WITH audiences AS (
    SELECT
        date_trunc('week', epoch_ms(ts))::DATE AS week_start, artist,
        count(DISTINCT userid) AS listeners
    FROM listen_events
    WHERE artist IS NOT NULL AND userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
    GROUP BY ALL
), chart AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY listeners DESC)::INT AS chart_rank
    FROM audiences
)
SELECT
    chart.*, earlier.chart_rank AS previous_rank,
    earlier.chart_rank - chart.chart_rank AS places_gained,
    chart.week_start = min(chart.week_start) OVER (PARTITION BY chart.artist) AS is_new
FROM chart
LEFT JOIN chart AS earlier
    ON earlier.artist = chart.artist AND earlier.week_start = chart.week_start - 7
