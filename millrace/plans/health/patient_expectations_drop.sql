SELECT
    file_date,
    count(*) AS rows_in,
    count(
        patient_id || name || age || gender || address || contact_number || admission_date
    ) AS rows_kept,
    rows_in - rows_kept AS rows_dropped
FROM {{dated_admissions}}
GROUP BY file_date
