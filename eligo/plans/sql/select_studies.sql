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
fields AS (
    SELECT nct_id,
           json_extract_string(payload, '$.protocolSection.identificationModule.briefTitle') AS title,
           json_extract_string(payload, '$.protocolSection.statusModule.lastUpdatePostDateStruct.date') AS last_update,
           json_extract_string(payload, '$.protocolSection.statusModule.overallStatus') AS overall_status,
           json_extract_string(payload, '$.protocolSection.conditionsModule.conditions[*]') AS conditions,
           json_extract_string(payload, '$.protocolSection.designModule.studyType') AS study_type,
           json_extract_string(payload, '$.protocolSection.designModule.phases[*]') AS phases
    FROM current_records
),
picked AS (
    SELECT * FROM fields
    WHERE len(list_filter(conditions, lambda x: instr(translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'obesity') > 0)) > 0
      AND study_type = 'INTERVENTIONAL'
      AND list_has_any(phases, ['PHASE2', 'PHASE3'])
)
SELECT nct_id, title, last_update, overall_status,
       row_number() OVER (ORDER BY last_update DESC NULLS LAST, nct_id)::INTEGER AS rank
FROM picked QUALIFY rank <= 2000
