WITH places AS (
    SELECT *, unnest(range(3, length(file_path) + 1)) AS place FROM lake_files
), under AS (
    SELECT
        left(file_path, place - 1) AS directory,
        length(directory) - length(replace(directory, '/', '')) AS depth,
        size_bytes, modified_at
    FROM places
    WHERE file_path[place] = '/'
    UNION ALL
    SELECT '/', 0, size_bytes, modified_at FROM lake_files
)
SELECT
    directory, depth::INT AS depth, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
    max(size_bytes) AS largest_bytes, make_timestamp(epoch_us(max(modified_at))) AS last_modified
FROM under
GROUP BY ALL
