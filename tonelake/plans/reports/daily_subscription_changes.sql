WITH changes AS (
    SELECT DISTINCT userid, ts, lower(trim(page, ' ')) AS kind
    FROM status_change_events
    WHERE userid IS NOT NULL AND ts BETWEEN 0 AND 253402300799999
        AND kind IN ('submit upgrade', 'submit downgrade', 'submit cancel')
), days AS (
    SELECT
        epoch_ms(ts)::DATE AS event_date,
        count(*) FILTER (kind = 'submit upgrade') AS upgrades,
        count(*) FILTER (kind = 'submit downgrade') AS downgrades,
        count(*) FILTER (kind = 'submit cancel') AS cancellations,
        upgrades - downgrades - cancellations AS net_change
    FROM changes
    GROUP BY event_date
)
SELECT *, (sum(net_change) OVER (ORDER BY event_date))::BIGINT AS running_net FROM days
