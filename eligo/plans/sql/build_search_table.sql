WITH records AS (
    SELECT json_extract_string(line, '$.nct_id') AS nct_id,
           json_extract_string(line, '$.source_batch') AS source_batch,
           json_extract(line, '$.payload.protocolSection') AS study
    FROM (SELECT CASE WHEN regexp_matches(file_name, '^studies_[^/]*\.ndjson$') THEN line END AS line FROM batch_lines)
    WHERE json_type(json_extract(line, '$.nct_id')) = 'VARCHAR'
      AND json_extract_string(line, '$.nct_id') <> ''
),
current AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY source_batch DESC NULLS LAST) = 1
),
units (unit, years) AS (VALUES ('year', 1.0::DOUBLE), ('month', 1 / 12.0::DOUBLE), ('week', 7 / 365.25::DOUBLE), ('day', 1 / 365.25::DOUBLE)),
ages AS (
    SELECT DISTINCT age, regexp_extract(age, '^[0-9]+')::DOUBLE * years AS years
    FROM (SELECT unnest([json_extract_string(study, '$.eligibilityModule.minimumAge'), json_extract_string(study, '$.eligibilityModule.maximumAge')]) AS age FROM current)
    JOIN units ON regexp_full_match(age, '[0-9]+ ' || unit || 's?', 'i')
),
answered AS (
    SELECT DISTINCT *, true AS has_facts FROM trial_facts
    WHERE coalesce(min_bmi::VARCHAR, max_bmi::VARCHAR, hba1c_threshold::VARCHAR, requires_diabetes::VARCHAR, excludes_diabetes::VARCHAR,
                   excludes_prior_bariatric_surgery::VARCHAR, excludes_pregnancy::VARCHAR) IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY nct_id ORDER BY extracted_at DESC) = 1
),
studies AS (
    SELECT nct_id,
           json_extract_string(study, '$.identificationModule.briefTitle') AS title,
           json_extract_string(study, '$.sponsorCollaboratorsModule.leadSponsor.name') AS lead_sponsor,
           json_extract_string(study, '$.sponsorCollaboratorsModule.leadSponsor.class') AS sponsor_class,
           json_extract_string(study, '$.designModule.studyType') AS study_type,
           json_extract(study, '$.designModule.phases')::VARCHAR[] AS phases,
           json_extract(study, '$.conditionsModule.conditions')::VARCHAR[] AS conditions,
           json_extract_string(study, '$.statusModule.overallStatus') AS overall_status,
           TRY_CAST(json_extract_string(study, '$.designModule.enrollmentInfo.count') AS BIGINT) AS enrollment,
           json_extract_string(study, '$.statusModule.startDateStruct.date') AS started,
           json_extract_string(study, '$.eligibilityModule.minimumAge') AS youngest,
           json_extract_string(study, '$.eligibilityModule.maximumAge') AS oldest,
           json_extract_string(study, '$.eligibilityModule.sex') AS sex,
           TRY_CAST(json_extract_string(study, '$.eligibilityModule.healthyVolunteers') AS BOOLEAN) AS healthy_volunteers
    FROM current
)
SELECT s.nct_id, title, lead_sponsor, sponsor_class, study_type, phases, conditions, overall_status, enrollment,
       CASE WHEN regexp_full_match(started, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(started || '-01' AS DATE)
            WHEN regexp_full_match(started, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(started AS DATE) END AS start_date,
       low.years AS min_age, high.years AS max_age, sex, healthy_volunteers,
       coalesce(has_facts, false) AS has_facts, min_bmi, max_bmi, hba1c_threshold,
       CASE WHEN hba1c_threshold IS NOT NULL THEN bound END AS hba1c_bound,
       requires_diabetes, excludes_diabetes, excludes_prior_bariatric_surgery, excludes_pregnancy, extraction_path, extracted_at
FROM studies s LEFT JOIN ages low ON youngest = low.age LEFT JOIN ages high ON oldest = high.age
LEFT JOIN answered f ON s.nct_id = f.nct_id LEFT JOIN hba1c_gates g ON s.nct_id = g.nct_id
