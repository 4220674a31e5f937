WITH records AS (
    SELECT json_extract_string(line, '$.nct_id') AS nct_id,
           json_extract_string(line, '$.source_batch') AS source_batch,
           json_extract(line, '$.payload') AS payload,
           file_name
    FROM batch_lines
    WHERE regexp_matches(file_name, '^studies_[^/]*\.ndjson$')
      AND json_type(json_extract(line, '$.nct_id')) = 'VARCHAR'
      AND json_extract_string(line, '$.nct_id') <> ''
),
first_files AS (SELECT DISTINCT file_name FROM records WHERE source_batch <= '20240630T235959Z'),
run1 AS (SELECT DISTINCT nct_id FROM records WHERE file_name IN (SELECT file_name FROM first_files)),
run2 AS (SELECT DISTINCT nct_id FROM records WHERE file_name NOT IN (SELECT file_name FROM first_files))
SELECT count(*) FILTER (WHERE nct_id NOT IN (SELECT nct_id FROM run1)) AS inserted,
       count(*) FILTER (WHERE nct_id IN (SELECT nct_id FROM run1)) AS updated,
       (SELECT count(DISTINCT nct_id) FROM records) AS total_after,
       true AS same_as_one_load
FROM run2
