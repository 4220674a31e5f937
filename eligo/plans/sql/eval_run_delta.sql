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
preds_eval_run_1 AS (
    SELECT * FROM flat WHERE run_id = 'eval_run_1'
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY responded_at DESC) = 1
),
preds_eval_run_2 AS (
    SELECT * FROM flat WHERE run_id = 'eval_run_2'
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY responded_at DESC) = 1
),
pairs AS (
    SELECT l.nct_id,
           l.min_bmi AS l_min_bmi, b.min_bmi AS b_min_bmi, a.min_bmi AS a_min_bmi,
           l.max_bmi AS l_max_bmi, b.max_bmi AS b_max_bmi, a.max_bmi AS a_max_bmi,
           l.hba1c_threshold AS l_hba1c_threshold, b.hba1c_threshold AS b_hba1c_threshold, a.hba1c_threshold AS a_hba1c_threshold,
           l.requires_diabetes AS l_requires_diabetes, b.requires_diabetes AS b_requires_diabetes, a.requires_diabetes AS a_requires_diabetes,
           l.excludes_diabetes AS l_excludes_diabetes, b.excludes_diabetes AS b_excludes_diabetes, a.excludes_diabetes AS a_excludes_diabetes,
           l.excludes_prior_bariatric_surgery AS l_excludes_prior_bariatric_surgery, b.excludes_prior_bariatric_surgery AS b_excludes_prior_bariatric_surgery, a.excludes_prior_bariatric_surgery AS a_excludes_prior_bariatric_surgery,
           l.excludes_pregnancy AS l_excludes_pregnancy, b.excludes_pregnancy AS b_excludes_pregnancy, a.excludes_pregnancy AS a_excludes_pregnancy
    FROM labels l JOIN preds_eval_run_1 b USING (nct_id) JOIN preds_eval_run_2 a USING (nct_id)
),
d AS (
SELECT 'min_bmi' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT ((l_min_bmi IS NOT DISTINCT FROM b_min_bmi) OR coalesce(abs(l_min_bmi - b_min_bmi) < 0.01, false)) AND ((l_min_bmi IS NOT DISTINCT FROM a_min_bmi) OR coalesce(abs(l_min_bmi - a_min_bmi) < 0.01, false))) AS improved, count(*) FILTER (WHERE ((l_min_bmi IS NOT DISTINCT FROM b_min_bmi) OR coalesce(abs(l_min_bmi - b_min_bmi) < 0.01, false)) AND NOT ((l_min_bmi IS NOT DISTINCT FROM a_min_bmi) OR coalesce(abs(l_min_bmi - a_min_bmi) < 0.01, false))) AS regressed FROM pairs
UNION ALL
SELECT 'max_bmi' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT ((l_max_bmi IS NOT DISTINCT FROM b_max_bmi) OR coalesce(abs(l_max_bmi - b_max_bmi) < 0.01, false)) AND ((l_max_bmi IS NOT DISTINCT FROM a_max_bmi) OR coalesce(abs(l_max_bmi - a_max_bmi) < 0.01, false))) AS improved, count(*) FILTER (WHERE ((l_max_bmi IS NOT DISTINCT FROM b_max_bmi) OR coalesce(abs(l_max_bmi - b_max_bmi) < 0.01, false)) AND NOT ((l_max_bmi IS NOT DISTINCT FROM a_max_bmi) OR coalesce(abs(l_max_bmi - a_max_bmi) < 0.01, false))) AS regressed FROM pairs
UNION ALL
SELECT 'hba1c_threshold' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT ((l_hba1c_threshold IS NOT DISTINCT FROM b_hba1c_threshold) OR coalesce(abs(l_hba1c_threshold - b_hba1c_threshold) < 0.01, false)) AND ((l_hba1c_threshold IS NOT DISTINCT FROM a_hba1c_threshold) OR coalesce(abs(l_hba1c_threshold - a_hba1c_threshold) < 0.01, false))) AS improved, count(*) FILTER (WHERE ((l_hba1c_threshold IS NOT DISTINCT FROM b_hba1c_threshold) OR coalesce(abs(l_hba1c_threshold - b_hba1c_threshold) < 0.01, false)) AND NOT ((l_hba1c_threshold IS NOT DISTINCT FROM a_hba1c_threshold) OR coalesce(abs(l_hba1c_threshold - a_hba1c_threshold) < 0.01, false))) AS regressed FROM pairs
UNION ALL
SELECT 'requires_diabetes' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT (l_requires_diabetes IS NOT DISTINCT FROM b_requires_diabetes) AND (l_requires_diabetes IS NOT DISTINCT FROM a_requires_diabetes)) AS improved, count(*) FILTER (WHERE (l_requires_diabetes IS NOT DISTINCT FROM b_requires_diabetes) AND NOT (l_requires_diabetes IS NOT DISTINCT FROM a_requires_diabetes)) AS regressed FROM pairs
UNION ALL
SELECT 'excludes_diabetes' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT (l_excludes_diabetes IS NOT DISTINCT FROM b_excludes_diabetes) AND (l_excludes_diabetes IS NOT DISTINCT FROM a_excludes_diabetes)) AS improved, count(*) FILTER (WHERE (l_excludes_diabetes IS NOT DISTINCT FROM b_excludes_diabetes) AND NOT (l_excludes_diabetes IS NOT DISTINCT FROM a_excludes_diabetes)) AS regressed FROM pairs
UNION ALL
SELECT 'excludes_prior_bariatric_surgery' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT (l_excludes_prior_bariatric_surgery IS NOT DISTINCT FROM b_excludes_prior_bariatric_surgery) AND (l_excludes_prior_bariatric_surgery IS NOT DISTINCT FROM a_excludes_prior_bariatric_surgery)) AS improved, count(*) FILTER (WHERE (l_excludes_prior_bariatric_surgery IS NOT DISTINCT FROM b_excludes_prior_bariatric_surgery) AND NOT (l_excludes_prior_bariatric_surgery IS NOT DISTINCT FROM a_excludes_prior_bariatric_surgery)) AS regressed FROM pairs
UNION ALL
SELECT 'excludes_pregnancy' AS field, count(*) AS pairs, count(*) FILTER (WHERE NOT (l_excludes_pregnancy IS NOT DISTINCT FROM b_excludes_pregnancy) AND (l_excludes_pregnancy IS NOT DISTINCT FROM a_excludes_pregnancy)) AS improved, count(*) FILTER (WHERE (l_excludes_pregnancy IS NOT DISTINCT FROM b_excludes_pregnancy) AND NOT (l_excludes_pregnancy IS NOT DISTINCT FROM a_excludes_pregnancy)) AS regressed FROM pairs
)
SELECT field, pairs, improved, regressed, pairs - improved - regressed AS unchanged FROM d
