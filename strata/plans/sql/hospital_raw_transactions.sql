-- The transactions raw table as loaded for the last file day: text kept, empty strings
-- NULL, day-first dates as yyyy-MM-dd, a UTC midnight load stamp.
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
)
SELECT transaction_id, patient_id, transaction_date, service_type, amount, payment_method, status,
       CAST(extract_date AS TIMESTAMP) AS load_ts
FROM dated
WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM hospital_doctor_file UNION ALL SELECT max(extract_date) FROM hospital_employee_file UNION ALL SELECT max(extract_date) FROM hospital_patient_file UNION ALL SELECT max(extract_date) FROM hospital_charge_file))
