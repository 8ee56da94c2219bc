-- Staged patients per assigned doctor, open admissions, and roster membership.
WITH d AS (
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
pa AS (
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
load AS (
    SELECT assigned_doctor_id, count(*) AS patients, count(*) FILTER (WHERE discharge_date IS NULL) AS admitted_open
    FROM pa WHERE assigned_doctor_id IS NOT NULL GROUP BY assigned_doctor_id
)
SELECT l.assigned_doctor_id, CAST(l.patients AS BIGINT) AS patients, CAST(l.admitted_open AS BIGINT) AS admitted_open,
       d.doctor_id IS NOT NULL AS known, d.specialization
FROM load l LEFT JOIN d ON d.doctor_id = l.assigned_doctor_id
