-- Final hospital doctors stage in closed form, for DuckDB over the daily file
-- table. Text is kept, empty strings become NULL, date columns are read day
-- first (d-M-yyyy, d/M/yyyy, d.M.yyyy or yyyy-MM-dd, real dates only) and
-- rewritten as yyyy-MM-dd. A day is applied when its file has no NULL and no
-- repeated key; each key holds the row of its latest applied day, stamped with
-- that day's midnight (UTC).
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
