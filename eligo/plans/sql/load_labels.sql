WITH labels AS (
    SELECT sheet, row_no, nct_id,
           CASE WHEN regexp_full_match(regexp_replace(min_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(min_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS min_bmi,
           CASE WHEN regexp_full_match(regexp_replace(max_bmi, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(max_bmi, '^\s+|\s+$', '', 'g')::DOUBLE END AS max_bmi,
           CASE WHEN regexp_full_match(regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN regexp_replace(hba1c_threshold, '^\s+|\s+$', '', 'g')::DOUBLE END AS hba1c_threshold,
           CASE WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS requires_diabetes,
           CASE WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_diabetes,
           CASE WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_prior_bariatric_surgery,
           CASE WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END AS excludes_pregnancy
    FROM label_sheet
)
SELECT * FROM labels
