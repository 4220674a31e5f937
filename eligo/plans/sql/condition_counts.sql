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
)
SELECT condition, count(*) AS n FROM (
    SELECT unnest(json_extract_string(payload, '$.protocolSection.conditionsModule.conditions[*]')) AS condition FROM current_records
) GROUP BY condition
