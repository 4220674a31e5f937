SELECT DISTINCT nct_id FROM label_sheet
WHERE (CASE WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(requires_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END) IS NULL OR (CASE WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_diabetes, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END) IS NULL OR (CASE WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_prior_bariatric_surgery, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END) IS NULL OR (CASE WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN true WHEN upper(regexp_replace(excludes_pregnancy, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN false END) IS NULL
