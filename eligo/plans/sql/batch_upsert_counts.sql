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
per_key AS (SELECT nct_id, source_batch, count(*) AS n FROM records GROUP BY nct_id, source_batch),
first_seen AS (SELECT nct_id, min(source_batch) AS source_batch FROM per_key GROUP BY nct_id),
inserted AS (SELECT source_batch, count(*) AS inserted FROM first_seen GROUP BY source_batch),
per_batch AS (SELECT source_batch, sum(n)::BIGINT AS lines, count(*) AS distinct_keys FROM per_key GROUP BY source_batch)
SELECT b.source_batch, b.lines, b.distinct_keys, (b.lines - b.distinct_keys)::BIGINT AS repeated_lines,
       coalesce(i.inserted, 0)::BIGINT AS inserted, (b.distinct_keys - coalesce(i.inserted, 0))::BIGINT AS updated
FROM per_batch b LEFT JOIN inserted i USING (source_batch)
