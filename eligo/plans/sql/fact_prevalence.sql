WITH latest AS (
    SELECT nct_id, max(extracted_at) AS extracted_at FROM trial_facts GROUP BY nct_id
),
facts AS (
    SELECT DISTINCT f.* FROM trial_facts f JOIN latest USING (nct_id, extracted_at)
)
SELECT count(*) AS trials,
       count(*) FILTER (WHERE excludes_pregnancy) AS excl_pregnancy,
       count(*) FILTER (WHERE excludes_prior_bariatric_surgery) AS excl_bariatric,
       count(*) FILTER (WHERE excludes_diabetes) AS excl_diabetes,
       count(*) FILTER (WHERE requires_diabetes) AS req_diabetes,
       count(*) FILTER (WHERE hba1c_threshold IS NOT NULL) AS has_hba1c_gate
FROM facts
