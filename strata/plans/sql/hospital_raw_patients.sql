-- The patients raw table as loaded for the last file day: text kept, empty strings
-- NULL, day-first dates as yyyy-MM-dd, a UTC midnight load stamp.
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
)
SELECT patient_id, first_name, last_name, date_of_birth, gender, blood_group, phone, address, city, admission_date, discharge_date, diagnosis, assigned_doctor_id,
       CAST(extract_date AS TIMESTAMP) AS load_ts
FROM dated
WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM hospital_doctor_file UNION ALL SELECT max(extract_date) FROM hospital_employee_file UNION ALL SELECT max(extract_date) FROM hospital_patient_file UNION ALL SELECT max(extract_date) FROM hospital_charge_file))
