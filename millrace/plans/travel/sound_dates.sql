-- The dates whose files pass every check.
SELECT file_date
FROM {{travel_quality_gate}}
GROUP BY file_date
HAVING bool_and(passed)
