WITH latest AS (
    SELECT nct_id, max(extracted_at) AS extracted_at FROM trial_facts GROUP BY nct_id
),
facts AS (
    SELECT DISTINCT f.* FROM trial_facts f JOIN latest USING (nct_id, extracted_at)
)
SELECT min_bmi, count(*) AS trials FROM facts WHERE min_bmi IS NOT NULL GROUP BY min_bmi
