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
tf AS (SELECT f.* FROM facts f WHERE f.nct_id IN (SELECT nct_id FROM current_records))
SELECT p.patient_id, count(DISTINCT tf.nct_id) AS eligible_trials
FROM patient_profiles p LEFT JOIN tf
  ON tf.min_bmi <= p.bmi AND (tf.max_bmi IS NULL OR tf.max_bmi >= p.bmi)
 AND NOT coalesce(tf.excludes_diabetes, false)
 AND (coalesce(p.has_diabetes, false) OR NOT coalesce(tf.requires_diabetes, false))
GROUP BY p.patient_id
