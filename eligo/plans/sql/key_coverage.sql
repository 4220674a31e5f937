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
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY source_batch DESC) = 1
),
total AS (SELECT count(*) AS total FROM current_records),
keys AS (SELECT nct_id, unnest(json_keys(json_extract(payload, '$.protocolSection'))) AS module_name FROM current_records),
counts AS (SELECT module_name, count(DISTINCT nct_id) AS studies FROM keys GROUP BY module_name)
SELECT module_name, studies, ((studies * 100) * 20 + (total)) // (2 * (total)) / 10.0 AS pct FROM counts, total
