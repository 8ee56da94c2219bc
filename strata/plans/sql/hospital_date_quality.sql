-- Per hospital date column and file day: values present, parsed day first, failed
-- and missing.
SELECT 'hospital_employee_file' AS table_name, 'hire_date' AS column_name, extract_date,
       CAST(count(*) FILTER (WHERE hire_date IS NOT NULL AND hire_date <> '') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE hire_date IS NOT NULL AND hire_date <> '' AND (CASE
            WHEN regexp_full_match(hire_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(hire_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(hire_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(hire_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(hire_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(hire_date AS DATE)
        END) IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE hire_date IS NOT NULL AND hire_date <> '' AND (CASE
            WHEN regexp_full_match(hire_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(hire_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(hire_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(hire_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(hire_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(hire_date AS DATE)
        END) IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE hire_date IS NULL OR hire_date = '') AS BIGINT) AS missing
FROM hospital_employee_file GROUP BY extract_date
UNION ALL
SELECT 'hospital_patient_file' AS table_name, 'date_of_birth' AS column_name, extract_date,
       CAST(count(*) FILTER (WHERE date_of_birth IS NOT NULL AND date_of_birth <> '') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE date_of_birth IS NOT NULL AND date_of_birth <> '' AND (CASE
            WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(date_of_birth, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(date_of_birth, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(date_of_birth, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(date_of_birth, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE)
        END) IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE date_of_birth IS NOT NULL AND date_of_birth <> '' AND (CASE
            WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(date_of_birth, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(date_of_birth, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(date_of_birth, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(date_of_birth, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE)
        END) IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE date_of_birth IS NULL OR date_of_birth = '') AS BIGINT) AS missing
FROM hospital_patient_file GROUP BY extract_date
UNION ALL
SELECT 'hospital_patient_file' AS table_name, 'admission_date' AS column_name, extract_date,
       CAST(count(*) FILTER (WHERE admission_date IS NOT NULL AND admission_date <> '') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE admission_date IS NOT NULL AND admission_date <> '' AND (CASE
            WHEN regexp_full_match(admission_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(admission_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(admission_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(admission_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(admission_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(admission_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(admission_date AS DATE)
        END) IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE admission_date IS NOT NULL AND admission_date <> '' AND (CASE
            WHEN regexp_full_match(admission_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(admission_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(admission_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(admission_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(admission_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(admission_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(admission_date AS DATE)
        END) IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE admission_date IS NULL OR admission_date = '') AS BIGINT) AS missing
FROM hospital_patient_file GROUP BY extract_date
UNION ALL
SELECT 'hospital_patient_file' AS table_name, 'discharge_date' AS column_name, extract_date,
       CAST(count(*) FILTER (WHERE discharge_date IS NOT NULL AND discharge_date <> '') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE discharge_date IS NOT NULL AND discharge_date <> '' AND (CASE
            WHEN regexp_full_match(discharge_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(discharge_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(discharge_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(discharge_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(discharge_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(discharge_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(discharge_date AS DATE)
        END) IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE discharge_date IS NOT NULL AND discharge_date <> '' AND (CASE
            WHEN regexp_full_match(discharge_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(discharge_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(discharge_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(discharge_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(discharge_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(discharge_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(discharge_date AS DATE)
        END) IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE discharge_date IS NULL OR discharge_date = '') AS BIGINT) AS missing
FROM hospital_patient_file GROUP BY extract_date
UNION ALL
SELECT 'hospital_charge_file' AS table_name, 'transaction_date' AS column_name, extract_date,
       CAST(count(*) FILTER (WHERE transaction_date IS NOT NULL AND transaction_date <> '') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE transaction_date IS NOT NULL AND transaction_date <> '' AND (CASE
            WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(transaction_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(transaction_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(transaction_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(transaction_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE)
        END) IS NOT NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE transaction_date IS NOT NULL AND transaction_date <> '' AND (CASE
            WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(transaction_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN try_cast(
                regexp_extract(transaction_date, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(transaction_date, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(transaction_date, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
            WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE)
        END) IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL OR transaction_date = '') AS BIGINT) AS missing
FROM hospital_charge_file GROUP BY extract_date
