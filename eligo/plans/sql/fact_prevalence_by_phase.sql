WITH latest AS (
    SELECT nct_id, max(extracted_at) AS extracted_at FROM trial_facts GROUP BY nct_id
),
facts AS (
    SELECT DISTINCT f.* FROM trial_facts f JOIN latest USING (nct_id, extracted_at)
),
records AS (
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
joined AS (
    SELECT f.*, json_extract_string(r.payload, '$.protocolSection.designModule.studyType') AS study_type,
           json_extract_string(r.payload, '$.protocolSection.designModule.phases[*]') AS phases
    FROM facts f JOIN current_records r USING (nct_id)
),
exploded AS (
    SELECT * EXCLUDE (phases), unnest(CASE WHEN len(phases) > 0 THEN phases ELSE [NULL::VARCHAR] END) AS phase FROM joined
)
SELECT study_type, phase, count(*) AS trials,
       count(*) FILTER (WHERE excludes_pregnancy) AS excl_pregnancy,
       count(*) FILTER (WHERE excludes_prior_bariatric_surgery) AS excl_bariatric,
       count(*) FILTER (WHERE excludes_diabetes) AS excl_diabetes,
       count(*) FILTER (WHERE requires_diabetes) AS req_diabetes,
       count(*) FILTER (WHERE hba1c_threshold IS NOT NULL) AS has_hba1c_gate
FROM exploded GROUP BY study_type, phase
