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
texts AS (SELECT nct_id, length(t)::BIGINT AS chars, t AS criteria FROM (
              SELECT nct_id, json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS t FROM current_records) WHERE t IS NOT NULL),
longest AS (SELECT 'LONGEST' AS side, row_number() OVER (ORDER BY chars DESC, nct_id)::INTEGER AS rank, nct_id, chars, criteria
            FROM texts QUALIFY rank <= 3),
shortest AS (SELECT 'SHORTEST' AS side, row_number() OVER (ORDER BY chars, nct_id)::INTEGER AS rank, nct_id, chars, criteria
             FROM texts QUALIFY rank <= 3)
SELECT * FROM longest UNION ALL SELECT * FROM shortest
