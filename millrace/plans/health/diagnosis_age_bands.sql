SELECT
    diagnosis_code, age_category,
    count(patient_id) AS patient_count,
    diagnosis_code || '_' || age_category AS code_age_category
FROM (
    SELECT
        *,
        CASE
            WHEN age BETWEEN 30 AND 39 THEN '30-40'
            WHEN age BETWEEN 40 AND 49 THEN '41-50'
            WHEN age BETWEEN 50 AND 59 THEN '51-60'
            WHEN age >= 60 THEN '61+'
        END AS age_category
    FROM patient_admissions
)
GROUP BY diagnosis_code, age_category
