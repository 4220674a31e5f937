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
)
SELECT * FROM flat
