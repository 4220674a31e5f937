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
versions AS (
    SELECT DISTINCT nct_id, source_batch,
           json_extract_string(payload, '$.protocolSection.statusModule.overallStatus') AS status,
           TRY_CAST(json_extract_string(payload, '$.protocolSection.designModule.enrollmentInfo.count') AS BIGINT) AS enrollment,
           json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS criteria
    FROM records
),
pairs AS (
    SELECT nct_id, lag(source_batch) OVER w AS from_batch, source_batch AS to_batch,
           lag(status) OVER w AS old_status, status AS new_status,
           lag(enrollment) OVER w AS old_enrollment, enrollment AS new_enrollment,
           lag(criteria) OVER w AS old_criteria, criteria AS new_criteria
    FROM versions WINDOW w AS (PARTITION BY nct_id ORDER BY source_batch)
),
changes AS (
    SELECT to_batch, old_status IS DISTINCT FROM new_status AS s,
           old_enrollment IS DISTINCT FROM new_enrollment AS e,
           old_criteria IS DISTINCT FROM new_criteria AS c
    FROM pairs WHERE from_batch IS NOT NULL
)
SELECT to_batch AS source_batch, count(*) AS reappeared,
       count(*) FILTER (WHERE s) AS status_changed,
       count(*) FILTER (WHERE e) AS enrollment_changed,
       count(*) FILTER (WHERE c) AS criteria_changed
FROM changes GROUP BY to_batch
