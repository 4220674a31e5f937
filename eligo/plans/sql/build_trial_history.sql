WITH records AS (
    SELECT json_extract_string(line, '$.nct_id') AS nct_id,
           json_extract_string(line, '$.source_batch') AS source_batch,
           json_extract(line, '$.payload.protocolSection') AS study
    FROM (SELECT CASE WHEN regexp_matches(file_name, '^studies_[^/]*\.ndjson$') THEN line END AS line FROM batch_lines)
    WHERE json_type(json_extract(line, '$.nct_id')) = 'VARCHAR'
      AND json_extract_string(line, '$.nct_id') <> ''
),
versions AS (
    SELECT DISTINCT nct_id, source_batch,
           json_extract_string(study, '$.statusModule.overallStatus') AS overall_status,
           json_extract_string(study, '$.eligibilityModule.eligibilityCriteria') AS criteria_text
    FROM records WHERE source_batch IS NOT NULL
),
starts AS (
    SELECT *, row_number() OVER w = 1
              OR overall_status IS DISTINCT FROM lag(overall_status) OVER w
              OR criteria_text IS DISTINCT FROM lag(criteria_text) OVER w AS new
    FROM versions WINDOW w AS (PARTITION BY nct_id ORDER BY source_batch)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY nct_id ORDER BY source_batch) AS period FROM starts
)
SELECT nct_id, min(source_batch) AS valid_from,
       lead(min(source_batch)) OVER (PARTITION BY nct_id ORDER BY min(source_batch)) AS valid_to,
       count(*) AS batches, overall_status, criteria_text
FROM numbered GROUP BY nct_id, period, overall_status, criteria_text
