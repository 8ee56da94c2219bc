-- Rows loaded per hospital entity and day over the whole span, blank and repeated
-- lines included.
SELECT 'doctors' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM hospital_doctor_file UNION ALL SELECT extract_date AS d FROM hospital_employee_file UNION ALL SELECT extract_date AS d FROM hospital_patient_file UNION ALL SELECT extract_date AS d FROM hospital_charge_file)) s LEFT JOIN hospital_doctor_file x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'employees' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM hospital_doctor_file UNION ALL SELECT extract_date AS d FROM hospital_employee_file UNION ALL SELECT extract_date AS d FROM hospital_patient_file UNION ALL SELECT extract_date AS d FROM hospital_charge_file)) s LEFT JOIN hospital_employee_file x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'patients' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM hospital_doctor_file UNION ALL SELECT extract_date AS d FROM hospital_employee_file UNION ALL SELECT extract_date AS d FROM hospital_patient_file UNION ALL SELECT extract_date AS d FROM hospital_charge_file)) s LEFT JOIN hospital_patient_file x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'transactions' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM hospital_doctor_file UNION ALL SELECT extract_date AS d FROM hospital_employee_file UNION ALL SELECT extract_date AS d FROM hospital_patient_file UNION ALL SELECT extract_date AS d FROM hospital_charge_file)) s LEFT JOIN hospital_charge_file x ON x.extract_date = s.day GROUP BY s.day
