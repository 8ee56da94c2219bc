-- The employees raw table as loaded for the last file day: text kept, empty strings
-- NULL, day-first dates as yyyy-MM-dd, a UTC midnight load stamp.
WITH lines AS (
    SELECT
        extract_date,
        nullif(employee_id, '') AS employee_id,
        nullif(first_name, '') AS first_name,
        nullif(last_name, '') AS last_name,
        nullif(role, '') AS role,
        nullif(department, '') AS department,
        nullif(hire_date, '') AS hire_date_t,
        nullif(salary, '') AS salary,
        nullif(phone, '') AS phone,
        nullif(email, '') AS email,
        nullif(shift, '') AS shift
    FROM hospital_employee_file
),
dated AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(hire_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(hire_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(hire_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN strftime(try_cast(
                regexp_extract(hire_date_t, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(hire_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(hire_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
            WHEN regexp_full_match(hire_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN strftime(try_cast(hire_date_t AS DATE), '%Y-%m-%d')
        END AS hire_date
    FROM lines
)
SELECT employee_id, first_name, last_name, role, department, hire_date, salary, phone, email, shift,
       CAST(extract_date AS TIMESTAMP) AS load_ts
FROM dated
WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM hospital_doctor_file UNION ALL SELECT max(extract_date) FROM hospital_employee_file UNION ALL SELECT max(extract_date) FROM hospital_patient_file UNION ALL SELECT max(extract_date) FROM hospital_charge_file))
