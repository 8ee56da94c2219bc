-- Unique and not-null checks on the four hospital stage keys (stages in closed form).
WITH s_doctors AS (
    WITH lines AS (
        SELECT
            extract_date,
            nullif(doctor_id, '') AS doctor_id,
            nullif(first_name, '') AS first_name,
            nullif(last_name, '') AS last_name,
            nullif(specialization, '') AS specialization,
            nullif(license_number, '') AS license_number,
            nullif(department, '') AS department,
            nullif(years_experience, '') AS years_experience,
            nullif(phone, '') AS phone,
            nullif(email, '') AS email,
            nullif(consultation_fee, '') AS consultation_fee
        FROM hospital_doctor_file
    ),
    dated AS (
        SELECT
            *,
            NULL AS no_dates
        FROM lines
    ),
    days AS (
        SELECT extract_date
        FROM dated
        GROUP BY extract_date
        HAVING count(*) FILTER (WHERE doctor_id IS NULL) = 0
           AND count(doctor_id) = count(DISTINCT doctor_id)
    ),
    applied AS (
        SELECT d.*, row_number() OVER (PARTITION BY doctor_id ORDER BY d.extract_date DESC) AS newest
        FROM dated d JOIN days USING (extract_date)
    )
    SELECT doctor_id, first_name, last_name, specialization, license_number, department, years_experience, phone, email, consultation_fee,
           CAST(extract_date AS TIMESTAMP) AS load_ts
    FROM applied
    WHERE newest = 1
),
s_employees AS (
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
    ),
    days AS (
        SELECT extract_date
        FROM dated
        GROUP BY extract_date
        HAVING count(*) FILTER (WHERE employee_id IS NULL) = 0
           AND count(employee_id) = count(DISTINCT employee_id)
    ),
    applied AS (
        SELECT d.*, row_number() OVER (PARTITION BY employee_id ORDER BY d.extract_date DESC) AS newest
        FROM dated d JOIN days USING (extract_date)
    )
    SELECT employee_id, first_name, last_name, role, department, hire_date, salary, phone, email, shift,
           CAST(extract_date AS TIMESTAMP) AS load_ts
    FROM applied
    WHERE newest = 1
),
s_patients AS (
    WITH lines AS (
        SELECT
            extract_date,
            nullif(patient_id, '') AS patient_id,
            nullif(first_name, '') AS first_name,
            nullif(last_name, '') AS last_name,
            nullif(date_of_birth, '') AS date_of_birth_t,
            nullif(gender, '') AS gender,
            nullif(blood_group, '') AS blood_group,
            nullif(phone, '') AS phone,
            nullif(address, '') AS address,
            nullif(city, '') AS city,
            nullif(admission_date, '') AS admission_date_t,
            nullif(discharge_date, '') AS discharge_date_t,
            nullif(diagnosis, '') AS diagnosis,
            nullif(assigned_doctor_id, '') AS assigned_doctor_id
        FROM hospital_patient_file
    ),
    dated AS (
        SELECT
            *,
            CASE
                WHEN regexp_full_match(date_of_birth_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  OR regexp_full_match(date_of_birth_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(date_of_birth_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
                THEN strftime(try_cast(
                    regexp_extract(date_of_birth_t, '([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(date_of_birth_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(date_of_birth_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
                WHEN regexp_full_match(date_of_birth_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(date_of_birth_t AS DATE), '%Y-%m-%d')
            END AS date_of_birth,
            CASE
                WHEN regexp_full_match(admission_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  OR regexp_full_match(admission_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(admission_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
                THEN strftime(try_cast(
                    regexp_extract(admission_date_t, '([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(admission_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(admission_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
                WHEN regexp_full_match(admission_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(admission_date_t AS DATE), '%Y-%m-%d')
            END AS admission_date,
            CASE
                WHEN regexp_full_match(discharge_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  OR regexp_full_match(discharge_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(discharge_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
                THEN strftime(try_cast(
                    regexp_extract(discharge_date_t, '([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(discharge_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(discharge_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
                WHEN regexp_full_match(discharge_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(discharge_date_t AS DATE), '%Y-%m-%d')
            END AS discharge_date
        FROM lines
    ),
    days AS (
        SELECT extract_date
        FROM dated
        GROUP BY extract_date
        HAVING count(*) FILTER (WHERE patient_id IS NULL) = 0
           AND count(patient_id) = count(DISTINCT patient_id)
    ),
    applied AS (
        SELECT d.*, row_number() OVER (PARTITION BY patient_id ORDER BY d.extract_date DESC) AS newest
        FROM dated d JOIN days USING (extract_date)
    )
    SELECT patient_id, first_name, last_name, date_of_birth, gender, blood_group, phone, address, city, admission_date, discharge_date, diagnosis, assigned_doctor_id,
           CAST(extract_date AS TIMESTAMP) AS load_ts
    FROM applied
    WHERE newest = 1
),
s_transactions AS (
    WITH lines AS (
        SELECT
            extract_date,
            nullif(transaction_id, '') AS transaction_id,
            nullif(patient_id, '') AS patient_id,
            nullif(transaction_date, '') AS transaction_date_t,
            nullif(service_type, '') AS service_type,
            nullif(amount, '') AS amount,
            nullif(payment_method, '') AS payment_method,
            nullif(status, '') AS status
        FROM hospital_charge_file
    ),
    dated AS (
        SELECT
            *,
            CASE
                WHEN regexp_full_match(transaction_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  OR regexp_full_match(transaction_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(transaction_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
                THEN strftime(try_cast(
                    regexp_extract(transaction_date_t, '([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(transaction_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(transaction_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
                WHEN regexp_full_match(transaction_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(transaction_date_t AS DATE), '%Y-%m-%d')
            END AS transaction_date
        FROM lines
    ),
    days AS (
        SELECT extract_date
        FROM dated
        GROUP BY extract_date
        HAVING count(*) FILTER (WHERE transaction_id IS NULL) = 0
           AND count(transaction_id) = count(DISTINCT transaction_id)
    ),
    applied AS (
        SELECT d.*, row_number() OVER (PARTITION BY transaction_id ORDER BY d.extract_date DESC) AS newest
        FROM dated d JOIN days USING (extract_date)
    )
    SELECT transaction_id, patient_id, transaction_date, service_type, amount, payment_method, status,
           CAST(extract_date AS TIMESTAMP) AS load_ts
    FROM applied
    WHERE newest = 1
)
SELECT table_name, column_name, check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT doctor_id FROM s_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'doctors', 'doctor_id', 'not_null', CAST((SELECT count(*) FROM s_doctors WHERE doctor_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT employee_id FROM s_employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'employees', 'employee_id', 'not_null', CAST((SELECT count(*) FROM s_employees WHERE employee_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT patient_id FROM s_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'patients', 'patient_id', 'not_null', CAST((SELECT count(*) FROM s_patients WHERE patient_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT transaction_id FROM s_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'transactions', 'transaction_id', 'not_null', CAST((SELECT count(*) FROM s_transactions WHERE transaction_id IS NULL) AS BIGINT)
)
