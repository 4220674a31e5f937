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
versions AS (SELECT DISTINCT nct_id, source_batch,
                    json_extract_string(payload, '$.protocolSection.eligibilityModule.eligibilityCriteria') AS t
             FROM records),
ext AS (SELECT nct_id, max(extracted_at) AS extracted_at FROM trial_facts GROUP BY nct_id),
seen AS (SELECT v.nct_id, max(v.source_batch) AS seen_batch FROM versions v JOIN ext USING (nct_id)
         WHERE strptime(v.source_batch, '%Y%m%dT%H%M%SZ') <= ext.extracted_at GROUP BY v.nct_id),
cur AS (SELECT nct_id, max(source_batch) AS current_batch FROM versions GROUP BY nct_id)
SELECT e.nct_id, e.extracted_at, s.seen_batch, c.current_batch
FROM ext e JOIN seen s USING (nct_id) JOIN cur c USING (nct_id)
JOIN versions vs ON vs.nct_id = e.nct_id AND vs.source_batch = s.seen_batch
JOIN versions vc ON vc.nct_id = e.nct_id AND vc.source_batch = c.current_batch
WHERE vs.t IS DISTINCT FROM vc.t
