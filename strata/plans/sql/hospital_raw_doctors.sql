-- The doctors raw table as loaded for the last file day: text kept, empty strings
-- NULL, day-first dates as yyyy-MM-dd, a UTC midnight load stamp.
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
)
SELECT doctor_id, first_name, last_name, specialization, license_number, department, years_experience, phone, email, consultation_fee,
       CAST(extract_date AS TIMESTAMP) AS load_ts
FROM dated
WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM hospital_doctor_file UNION ALL SELECT max(extract_date) FROM hospital_employee_file UNION ALL SELECT max(extract_date) FROM hospital_patient_file UNION ALL SELECT max(extract_date) FROM hospital_charge_file))
