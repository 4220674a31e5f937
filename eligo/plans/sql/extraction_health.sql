SELECT extraction_path, count(*) AS n,
       count(*) FILTER (WHERE min_bmi IS NULL AND max_bmi IS NULL AND hba1c_threshold IS NULL
                          AND requires_diabetes IS NULL AND excludes_diabetes IS NULL) AS all_null_rows
FROM trial_facts GROUP BY extraction_path
