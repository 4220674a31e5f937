WITH flat AS (
    SELECT run_id, nct_id, responded_at,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.min_bmi')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(response, '$.structured_output[0].raw_message.min_bmi')::DOUBLE
                WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.min_bmi')) = 'VARCHAR' AND regexp_full_match(json_extract_string(response, '$.structured_output[0].raw_message.min_bmi'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                THEN trim(json_extract_string(response, '$.structured_output[0].raw_message.min_bmi'))::DOUBLE END AS min_bmi,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.max_bmi')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(response, '$.structured_output[0].raw_message.max_bmi')::DOUBLE
                WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.max_bmi')) = 'VARCHAR' AND regexp_full_match(json_extract_string(response, '$.structured_output[0].raw_message.max_bmi'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                THEN trim(json_extract_string(response, '$.structured_output[0].raw_message.max_bmi'))::DOUBLE END AS max_bmi,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.hba1c_threshold')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(response, '$.structured_output[0].raw_message.hba1c_threshold')::DOUBLE
                WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.hba1c_threshold')) = 'VARCHAR' AND regexp_full_match(json_extract_string(response, '$.structured_output[0].raw_message.hba1c_threshold'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                THEN trim(json_extract_string(response, '$.structured_output[0].raw_message.hba1c_threshold'))::DOUBLE END AS hba1c_threshold,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.requires_diabetes')) = 'BOOLEAN' THEN json_extract(response, '$.structured_output[0].raw_message.requires_diabetes')::VARCHAR = 'true' END AS requires_diabetes,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.excludes_diabetes')) = 'BOOLEAN' THEN json_extract(response, '$.structured_output[0].raw_message.excludes_diabetes')::VARCHAR = 'true' END AS excludes_diabetes,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.excludes_prior_bariatric_surgery')) = 'BOOLEAN' THEN json_extract(response, '$.structured_output[0].raw_message.excludes_prior_bariatric_surgery')::VARCHAR = 'true' END AS excludes_prior_bariatric_surgery,
           CASE WHEN json_type(json_extract(response, '$.structured_output[0].raw_message.excludes_pregnancy')) = 'BOOLEAN' THEN json_extract(response, '$.structured_output[0].raw_message.excludes_pregnancy')::VARCHAR = 'true' END AS excludes_pregnancy
    FROM (SELECT run_id, nct_id, responded_at, CASE WHEN json_valid(response) THEN response END AS response FROM model_responses)
),
labels AS (
    SELECT sheet, row_no, nct_id,
           CASE WHEN regexp_full_match(regexp_replace(min_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(min_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS min_bmi,
           CASE WHEN regexp_full_match(regexp_replace(max_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(max_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS max_bmi,
           CASE WHEN regexp_full_match(regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g')::DOUBLE END AS hba1c_threshold,
           CASE WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS requires_diabetes,
           CASE WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_diabetes,
           CASE WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_prior_bariatric_surgery,
           CASE WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_pregnancy
    FROM label_sheet
),
preds_eval_run_2 AS (
    SELECT * FROM flat WHERE run_id = 'eval_run_2'
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY responded_at DESC) = 1
),
pairs AS (
    SELECT l.sheet, l.row_no, l.nct_id,
           l.min_bmi AS l_min_bmi, p.min_bmi AS p_min_bmi,
           l.max_bmi AS l_max_bmi, p.max_bmi AS p_max_bmi,
           l.hba1c_threshold AS l_hba1c_threshold, p.hba1c_threshold AS p_hba1c_threshold,
           l.requires_diabetes AS l_requires_diabetes, p.requires_diabetes AS p_requires_diabetes,
           l.excludes_diabetes AS l_excludes_diabetes, p.excludes_diabetes AS p_excludes_diabetes,
           l.excludes_prior_bariatric_surgery AS l_excludes_prior_bariatric_surgery, p.excludes_prior_bariatric_surgery AS p_excludes_prior_bariatric_surgery,
           l.excludes_pregnancy AS l_excludes_pregnancy, p.excludes_pregnancy AS p_excludes_pregnancy
    FROM labels l JOIN preds_eval_run_2 p USING (nct_id)
)
SELECT sheet, row_no, nct_id,
       ((l_min_bmi IS NOT DISTINCT FROM p_min_bmi) OR coalesce(abs(l_min_bmi - p_min_bmi) < 0.01, false)) AS min_bmi_ok,
       ((l_max_bmi IS NOT DISTINCT FROM p_max_bmi) OR coalesce(abs(l_max_bmi - p_max_bmi) < 0.01, false)) AS max_bmi_ok,
       ((l_hba1c_threshold IS NOT DISTINCT FROM p_hba1c_threshold) OR coalesce(abs(l_hba1c_threshold - p_hba1c_threshold) < 0.01, false)) AS hba1c_threshold_ok,
       (l_requires_diabetes IS NOT DISTINCT FROM p_requires_diabetes) AS requires_diabetes_ok,
       (l_excludes_diabetes IS NOT DISTINCT FROM p_excludes_diabetes) AS excludes_diabetes_ok,
       (l_excludes_prior_bariatric_surgery IS NOT DISTINCT FROM p_excludes_prior_bariatric_surgery) AS excludes_prior_bariatric_surgery_ok,
       (l_excludes_pregnancy IS NOT DISTINCT FROM p_excludes_pregnancy) AS excludes_pregnancy_ok
FROM pairs
