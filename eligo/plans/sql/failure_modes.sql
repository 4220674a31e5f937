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
    SELECT inclusion_text, exclusion_text, nct_id,
           CASE WHEN regexp_full_match(regexp_replace(min_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(min_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS min_bmi,
           CASE WHEN regexp_full_match(regexp_replace(max_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(max_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS max_bmi,
           CASE WHEN regexp_full_match(regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g')::DOUBLE END AS hba1c_threshold,
           CASE WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS requires_diabetes,
           CASE WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_diabetes,
           CASE WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_prior_bariatric_surgery,
           CASE WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_pregnancy
    FROM label_sheet
),
preds AS (
    SELECT * FROM flat WHERE run_id = 'eval_run_2'
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY responded_at DESC) = 1
),
pairs AS (
    SELECT l.nct_id, l.inclusion_text, l.exclusion_text, p.min_bmi IS NULL AND p.max_bmi IS NULL AND p.hba1c_threshold IS NULL AND p.requires_diabetes IS NULL AND p.excludes_diabetes IS NULL AND p.excludes_prior_bariatric_surgery IS NULL AND p.excludes_pregnancy IS NULL AS call_failed,
           l.min_bmi AS l_min_bmi, p.min_bmi AS p_min_bmi, l.max_bmi AS l_max_bmi, p.max_bmi AS p_max_bmi, l.hba1c_threshold AS l_hba1c_threshold, p.hba1c_threshold AS p_hba1c_threshold, l.requires_diabetes AS l_requires_diabetes, p.requires_diabetes AS p_requires_diabetes, l.excludes_diabetes AS l_excludes_diabetes, p.excludes_diabetes AS p_excludes_diabetes, l.excludes_prior_bariatric_surgery AS l_excludes_prior_bariatric_surgery, p.excludes_prior_bariatric_surgery AS p_excludes_prior_bariatric_surgery, l.excludes_pregnancy AS l_excludes_pregnancy, p.excludes_pregnancy AS p_excludes_pregnancy
    FROM labels l JOIN preds p USING (nct_id)
),
cells AS (
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'min_bmi' AS field, 'number' AS kind, l_min_bmi::DOUBLE AS label, p_min_bmi::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'max_bmi' AS field, 'number' AS kind, l_max_bmi::DOUBLE AS label, p_max_bmi::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'hba1c_threshold' AS field, 'number' AS kind, l_hba1c_threshold::DOUBLE AS label, p_hba1c_threshold::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'requires_diabetes' AS field, 'boolean' AS kind, l_requires_diabetes::DOUBLE AS label, p_requires_diabetes::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'excludes_diabetes' AS field, 'boolean' AS kind, l_excludes_diabetes::DOUBLE AS label, p_excludes_diabetes::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'excludes_prior_bariatric_surgery' AS field, 'boolean' AS kind, l_excludes_prior_bariatric_surgery::DOUBLE AS label, p_excludes_prior_bariatric_surgery::DOUBLE AS predicted FROM pairs
    UNION ALL
    SELECT nct_id, inclusion_text, exclusion_text, call_failed, 'excludes_pregnancy' AS field, 'boolean' AS kind, l_excludes_pregnancy::DOUBLE AS label, p_excludes_pregnancy::DOUBLE AS predicted FROM pairs
),
wrong AS (
    SELECT *, regexp_extract_all(inclusion_text, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS numbers
    FROM cells
    WHERE label IS DISTINCT FROM predicted AND NOT coalesce(kind = 'number' AND abs(label - predicted) < 0.01, false)
),
named AS (
    SELECT nct_id, field, CASE
        WHEN call_failed THEN 'CALL_FAILED'
        WHEN kind = 'boolean' AND label IS NULL THEN 'BAD_LABEL'
        WHEN field = 'hba1c_threshold' AND (abs(0.09148 * label + 2.152 - predicted) < 0.05 OR abs(0.09148 * predicted + 2.152 - label) < 0.05) THEN 'UNITS'
        WHEN field IN ('min_bmi', 'max_bmi') AND list_contains(numbers, label) AND list_contains(numbers, predicted) THEN 'BMI_BANDS'
        WHEN field = 'excludes_diabetes' AND label = 1 AND predicted = 0 AND regexp_matches(exclusion_text, 'type 1|type 2|insulin-dependent', 'i') THEN 'SUBTYPE'
        WHEN predicted IS NULL OR (kind = 'boolean' AND predicted = 0) THEN 'MISSED'
        WHEN label IS NULL OR (kind = 'boolean' AND label = 0) THEN 'INVENTED'
        ELSE 'OTHER_VALUE' END AS mode
    FROM wrong
)
SELECT field, mode, count(*) AS mismatches, count(DISTINCT nct_id) AS studies FROM named GROUP BY ALL
