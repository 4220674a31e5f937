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
SELECT nct_id,
       json_extract_string(payload, '$.protocolSection.identificationModule.briefTitle') AS title,
       json_extract_string(payload, '$.protocolSection.designModule.studyType') AS study_type,
       CASE WHEN json_type(json_extract(payload, '$.protocolSection.designModule.phases')) = 'ARRAY' THEN json_extract_string(payload, '$.protocolSection.designModule.phases[*]') END AS phases,
       json_extract_string(payload, '$.protocolSection.statusModule.overallStatus') AS status,
       CASE WHEN json_type(json_extract(payload, '$.protocolSection.conditionsModule.conditions')) = 'ARRAY' THEN json_extract_string(payload, '$.protocolSection.conditionsModule.conditions[*]') END AS conditions,
       json_extract_string(payload, '$.protocolSection.eligibilityModule.minimumAge') AS min_age,
       json_extract_string(payload, '$.protocolSection.eligibilityModule.maximumAge') AS max_age,
       json_extract_string(payload, '$.protocolSection.eligibilityModule.sex') AS sex,
       CASE WHEN json_type(json_extract(payload, '$.protocolSection.eligibilityModule.healthyVolunteers')) = 'BOOLEAN'
            THEN json_extract(payload, '$.protocolSection.eligibilityModule.healthyVolunteers')::VARCHAR = 'true' END AS healthy_volunteers
FROM current_records ORDER BY nct_id LIMIT 20
