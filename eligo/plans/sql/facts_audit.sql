WITH latest AS (
    SELECT nct_id, max(extracted_at) AS extracted_at FROM trial_facts GROUP BY nct_id
),
facts AS (
    SELECT DISTINCT f.* FROM trial_facts f JOIN latest USING (nct_id, extracted_at)
)
SELECT nct_id, extracted_at, 'HBA1C_UNIT' AS issue, hba1c_threshold AS value,
       round(hba1c_threshold * 0.09148 + 2.152, 1) AS suggested
FROM facts WHERE hba1c_threshold > 20
UNION ALL
SELECT nct_id, extracted_at, 'BMI_INVERTED', min_bmi, NULL::DOUBLE FROM facts WHERE min_bmi > max_bmi
UNION ALL
SELECT nct_id, extracted_at, 'BMI_RANGE', min_bmi, NULL::DOUBLE FROM facts WHERE min_bmi < 10 OR min_bmi > 80
UNION ALL
SELECT nct_id, extracted_at, 'BMI_RANGE', max_bmi, NULL::DOUBLE FROM facts WHERE max_bmi < 10 OR max_bmi > 80
