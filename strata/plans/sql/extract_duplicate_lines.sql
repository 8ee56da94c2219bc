-- Lines repeated verbatim within one daily file (GROUP BY treats NULLs as equal).
SELECT 'retail_customer_extract' AS table_name, extract_date, customer_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_customer_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, contact_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_contact_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, address_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_address_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, product_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_product_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, order_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_order_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, transaction_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM retail_payment_extract GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'hospital_doctor_file' AS table_name, extract_date, doctor_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM hospital_doctor_file GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'hospital_employee_file' AS table_name, extract_date, employee_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM hospital_employee_file GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'hospital_patient_file' AS table_name, extract_date, patient_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM hospital_patient_file GROUP BY ALL)
WHERE copies > 1
UNION ALL
SELECT 'hospital_charge_file' AS table_name, extract_date, transaction_id AS key_value, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM hospital_charge_file GROUP BY ALL)
WHERE copies > 1
