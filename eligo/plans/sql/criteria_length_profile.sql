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
lengths AS (SELECT length(json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria'))::BIGINT AS n FROM current_records
            WHERE json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') IS NOT NULL)
SELECT min(n) AS min_chars, ((sum(n) * 2 + count(n)) // (2 * count(n)))::BIGINT AS avg_chars,
       quantile_cont(n::DOUBLE, 0.5) AS median_chars, quantile_cont(n::DOUBLE, 0.95) AS p95_chars,
       max(n) AS max_chars, ((sum(n) * 2 + 4) // 8)::BIGINT AS est_total_input_tokens
FROM lengths
