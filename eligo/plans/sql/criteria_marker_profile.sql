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
texts AS (SELECT translate(json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f,
                 json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS t
          FROM current_records WHERE json_extract(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') IS NOT NULL)
SELECT count(*) AS n,
       count(*) FILTER (WHERE instr(f, 'inclusion criteria') > 0) AS has_inclusion_header,
       count(*) FILTER (WHERE instr(f, 'exclusion criteria') > 0) AS has_exclusion_header,
       count(*) FILTER (WHERE instr(f, 'inclusion criteria') > 0 AND instr(f, 'exclusion criteria') > 0) AS has_both,
       count(*) FILTER (WHERE instr(f, 'inclusion') = 0 AND instr(f, 'exclusion') = 0) AS has_neither,
       count(*) FILTER (WHERE instr(t, '*') > 0) AS uses_asterisk,
       count(*) FILTER (WHERE instr(t, '-') > 0) AS uses_dash
FROM texts
