WITH page_studies AS (
    SELECT fetch_run, page_no, generate_subscripts(studies, 1) - 1 AS position, unnest(studies) AS study
    FROM (SELECT fetch_run, page_no, json_extract(body, '$.studies[*]') AS studies FROM api_pages)
),
keyed AS (
    SELECT fetch_run, page_no, position::INTEGER AS position, study,
           json_extract_string(study, '$.protocolSection.identificationModule.nctId') AS nct_id
    FROM page_studies
),
classified AS (
    SELECT *, CASE WHEN nct_id IS NULL THEN 'MISSING_KEY' WHEN nct_id = '' THEN 'EMPTY_KEY'
                   WHEN row_number() OVER (PARTITION BY fetch_run, nct_id ORDER BY page_no, position) > 1 THEN 'REPEAT' END AS reason
    FROM keyed
)
SELECT fetch_run, page_no, position, nct_id, reason FROM classified WHERE reason IS NOT NULL
