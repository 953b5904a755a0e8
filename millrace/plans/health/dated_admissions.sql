-- Admissions whose date is null unless it is a real day written yyyy-MM-dd.
SELECT
    * REPLACE (
        try_cast(regexp_extract(admission_date, '^\d{4}-\d{2}-\d{2}\z') AS DATE) AS admission_date
    )
FROM patient_admissions
