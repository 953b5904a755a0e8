SELECT patient_id, age, if(age >= 60, 'Y', 'N') AS senior_citizen_flag
FROM patient_admissions
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_date DESC, age DESC NULLS LAST) = 1
