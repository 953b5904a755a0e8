SELECT
    row_number() OVER (ORDER BY count(*) DESC, diagnosis_code NULLS LAST)::INT AS rank,
    diagnosis_code,
    count(*) AS admissions
FROM patient_admissions
GROUP BY diagnosis_code
QUALIFY rank <= 3
