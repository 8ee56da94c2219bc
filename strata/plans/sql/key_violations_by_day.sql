-- Per source table and file day: NULL keys, keys on several lines, and surplus lines.
SELECT 'retail_customer_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN customer_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN customer_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN customer_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, customer_id, count(*) AS n FROM retail_customer_extract GROUP BY extract_date, customer_id)
GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN contact_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN contact_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN contact_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, contact_id, count(*) AS n FROM retail_contact_extract GROUP BY extract_date, contact_id)
GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN address_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN address_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN address_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, address_id, count(*) AS n FROM retail_address_extract GROUP BY extract_date, address_id)
GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN product_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN product_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN product_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, product_id, count(*) AS n FROM retail_product_extract GROUP BY extract_date, product_id)
GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN order_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN order_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN order_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, order_id, count(*) AS n FROM retail_order_extract GROUP BY extract_date, order_id)
GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN transaction_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN transaction_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN transaction_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, transaction_id, count(*) AS n FROM retail_payment_extract GROUP BY extract_date, transaction_id)
GROUP BY extract_date
UNION ALL
SELECT 'hospital_doctor_file' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN doctor_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN doctor_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN doctor_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, doctor_id, count(*) AS n FROM hospital_doctor_file GROUP BY extract_date, doctor_id)
GROUP BY extract_date
UNION ALL
SELECT 'hospital_employee_file' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN employee_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN employee_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN employee_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, employee_id, count(*) AS n FROM hospital_employee_file GROUP BY extract_date, employee_id)
GROUP BY extract_date
UNION ALL
SELECT 'hospital_patient_file' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN patient_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN patient_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN patient_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, patient_id, count(*) AS n FROM hospital_patient_file GROUP BY extract_date, patient_id)
GROUP BY extract_date
UNION ALL
SELECT 'hospital_charge_file' AS table_name, extract_date,
       CAST(coalesce(sum(CASE WHEN transaction_id IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN transaction_id IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(CASE WHEN transaction_id IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS repeated_lines
FROM (SELECT extract_date, transaction_id, count(*) AS n FROM hospital_charge_file GROUP BY extract_date, transaction_id)
GROUP BY extract_date
