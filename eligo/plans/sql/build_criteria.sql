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
texts AS (
    SELECT nct_id, json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS t FROM current_records
),
positions AS (
    SELECT nct_id, t, length(t) AS chars,
           instr(translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'inclusion criteria') AS i,
           instr(translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'exclusion criteria') AS e
    FROM texts WHERE t IS NOT NULL
),
criteria AS (
    SELECT nct_id, t AS criteria_text, chars::INTEGER AS criteria_chars,
           CASE WHEN i > 0 AND i < e THEN trim(substring(t, i, e - i), ' ') END AS inclusion_text,
           CASE WHEN i > 0 AND i < e THEN trim(substring(t, e), ' ') END AS exclusion_text,
           CASE WHEN i > 0 AND i < e THEN 'BOTH_HEADERS' ELSE 'IRREGULAR' END AS split_method,
           NOT (i > 0 AND i < e) AS needs_llm_split
    FROM positions
)
SELECT * FROM criteria
