SELECT
    record_id, patient_id, hospital_id, diagnosis_code, disease, diagnosis_date,
    doctor AS physician,
    ward,
    stay_days::BIGINT AS stay_days,
    NULL::DATE AS discharge_date
FROM {{GROWN_CLINICAL}}
