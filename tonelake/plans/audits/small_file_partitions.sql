WITH folders AS (
    SELECT
        regexp_replace(file_path, '/[^/]*$', '') AS directory, count(*) AS n_files,
        count(*) FILTER (size_bytes = 0) AS n_empty, sum(size_bytes)::BIGINT AS total_bytes,
        greatest(ceil(sum(size_bytes) / 134217728), 1)::BIGINT AS target_files
    FROM lake_files
    WHERE file_path LIKE '/bronze/%' AND file_path LIKE '%.parquet'
        AND NOT contains(file_path, '/_') AND NOT contains(file_path, '/.')
    GROUP BY ALL
)
SELECT *, n_files - target_files AS files_saved FROM folders WHERE n_files > target_files
