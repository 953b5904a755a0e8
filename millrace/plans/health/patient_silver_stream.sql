SELECT patient_id, name, age, gender, address, contact_number, admission_date, diagnosis_description
FROM {{dated_admissions}}
LEFT JOIN {{DIAGNOSES}} USING (diagnosis_code)
