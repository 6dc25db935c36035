WITH hours AS (
    SELECT
        regexp_extract(file_path, '([^/]+)/date=(\d{4}-\d\d-\d\d)/hour=(\d\d?)/[^/]*$',
            ['name', 'date', 'hour']) AS folder,
        regexp_replace(file_path, '/[^/]*$', '') AS directory, max(modified_at) AS last_write
    FROM lake_files
    WHERE file_path LIKE '/bronze/%' AND file_path LIKE '%.parquet'
        AND NOT contains(file_path, '/_') AND NOT contains(file_path, '/.')
    GROUP BY ALL
), waits AS (
    SELECT
        folder.name AS table_name,
        ceil(epoch_us(last_write) // 1000 / 3600000) - epoch(try_cast(folder.date AS DATE)) / 3600
            - try_cast(folder.hour AS INT) - 1 AS wait
    FROM hours
), counts AS (
    SELECT table_name, greatest(wait, 0)::BIGINT AS hours_after, count(*) AS n_partitions
    FROM waits
    WHERE wait IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(n_partitions) OVER (PARTITION BY table_name ORDER BY hours_after)
        / sum(n_partitions) OVER (PARTITION BY table_name) AS settled_share
FROM counts
