WITH records AS (
    SELECT json_extract_string(line, '$.nct_id') AS nct_id,
           json_extract_string(line, '$.source_batch') AS source_batch,
           json_extract(line, '$.payload') AS payload,
           file_name
    FROM batch_lines
    WHERE regexp_matches(file_name, '^studies_[^/]*\.ndjson$')
      AND json_type(json_extract(line, '$.nct_id')) = 'VARCHAR'
      AND json_extract_string(line, '$.nct_id') <> ''
)
SELECT nct_id, count(DISTINCT source_batch) AS batches, count(*) AS lines,
       min(source_batch) AS first_batch, max(source_batch) AS last_batch
FROM records GROUP BY nct_id
