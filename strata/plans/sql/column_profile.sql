-- Per source column over all days: NULLs, missing-value tokens, distinct values and
-- text lengths in characters.
SELECT 'retail_customer_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_customer_extract, LATERAL (VALUES ('customer_id', customer_id), ('first_name', first_name), ('last_name', last_name), ('gender', gender), ('date_of_birth', date_of_birth), ('registration_date', registration_date), ('customer_type', customer_type), ('status', status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'retail_contact_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_contact_extract, LATERAL (VALUES ('contact_id', contact_id), ('customer_id', customer_id), ('email', email), ('phone', phone), ('contact_type', contact_type), ('is_verified', is_verified), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'retail_address_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_address_extract, LATERAL (VALUES ('address_id', address_id), ('customer_id', customer_id), ('contact_id', contact_id), ('address_type', address_type), ('address_line1', address_line1), ('address_line2', address_line2), ('city', city), ('state', state), ('country', country), ('postal_code', postal_code), ('is_default', is_default), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'retail_product_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_product_extract, LATERAL (VALUES ('product_id', product_id), ('name', name), ('category', category), ('brand', brand), ('unit_price', unit_price), ('available_quantity', available_quantity), ('status', status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'retail_order_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_order_extract, LATERAL (VALUES ('order_id', order_id), ('product_id', product_id), ('customer_id', customer_id), ('order_date', order_date), ('quantity', quantity), ('unit_price', unit_price), ('total_amount', total_amount), ('payment_method', payment_method), ('order_status', order_status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'retail_payment_extract' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM retail_payment_extract, LATERAL (VALUES ('transaction_id', transaction_id), ('order_id', order_id), ('customer_id', customer_id), ('transaction_date', transaction_date), ('amount', amount), ('payment_method', payment_method), ('transaction_type', transaction_type), ('transaction_status', transaction_status), ('payment_gateway', payment_gateway), ('gateway_reference_id', gateway_reference_id), ('currency', currency), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'hospital_doctor_file' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM hospital_doctor_file, LATERAL (VALUES ('doctor_id', doctor_id), ('first_name', first_name), ('last_name', last_name), ('specialization', specialization), ('license_number', license_number), ('department', department), ('years_experience', years_experience), ('phone', phone), ('email', email), ('consultation_fee', consultation_fee)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'hospital_employee_file' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM hospital_employee_file, LATERAL (VALUES ('employee_id', employee_id), ('first_name', first_name), ('last_name', last_name), ('role', role), ('department', department), ('hire_date', hire_date), ('salary', salary), ('phone', phone), ('email', email), ('shift', shift)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'hospital_patient_file' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM hospital_patient_file, LATERAL (VALUES ('patient_id', patient_id), ('first_name', first_name), ('last_name', last_name), ('date_of_birth', date_of_birth), ('gender', gender), ('blood_group', blood_group), ('phone', phone), ('address', address), ('city', city), ('admission_date', admission_date), ('discharge_date', discharge_date), ('diagnosis', diagnosis), ('assigned_doctor_id', assigned_doctor_id)) AS cells(column_name, value)
GROUP BY column_name
UNION ALL
SELECT 'hospital_charge_file' AS table_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS tokens,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM hospital_charge_file, LATERAL (VALUES ('transaction_id', transaction_id), ('patient_id', patient_id), ('transaction_date', transaction_date), ('service_type', service_type), ('amount', amount), ('payment_method', payment_method), ('status', status)) AS cells(column_name, value)
GROUP BY column_name
