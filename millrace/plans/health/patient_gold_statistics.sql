WITH silver AS {{patient_silver_stream}},
twice AS (
    SELECT 'diagnosis' AS dimension, diagnosis_description AS group_value, gender AS other, *
    FROM silver
    UNION ALL
    SELECT 'gender', gender, diagnosis_description, *
    FROM silver
)
SELECT
    dimension, group_value,
    count(patient_id) AS patient_count,
    avg(age) AS avg_age,
    min(age) AS min_age,
    max(age) AS max_age,
    count(DISTINCT other) AS distinct_other
FROM twice
GROUP BY ALL
