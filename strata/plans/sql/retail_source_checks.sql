-- The seventeen source checks on the retail raw tables as loaded on the last file day
-- (every value of these files converts, so each raw table holds that day's lines).
SELECT table_name, column_name, check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_customer_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_customer_extract)
UNION ALL
SELECT 'customers', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_customer_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_customer_extract)
UNION ALL
SELECT 'contact' AS table_name, 'contact_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE contact_id IS NULL OR contact_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_contact_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_contact_extract)
UNION ALL
SELECT 'contact' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_contact_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_contact_extract)
UNION ALL
SELECT 'contact', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_contact_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_contact_extract)
UNION ALL
SELECT 'address' AS table_name, 'address_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE address_id IS NULL OR address_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_address_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_address_extract)
UNION ALL
SELECT 'address' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_address_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_address_extract)
UNION ALL
SELECT 'address', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_address_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_address_extract)
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_product_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_product_extract)
UNION ALL
SELECT 'products', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_product_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_product_extract)
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_order_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_order_extract)
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_order_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_order_extract)
UNION ALL
SELECT 'orders' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_order_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_order_extract)
UNION ALL
SELECT 'orders', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_order_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_order_extract)
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_payment_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_payment_extract)
UNION ALL
SELECT 'transactions' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS failures
FROM retail_payment_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_payment_extract)
UNION ALL
SELECT 'transactions', 'dq_flag', 'accepted_values',
       CAST(count(DISTINCT dq_flag) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                                          AND dq_flag NOT IN ('valid', 'invalid', 'duplicate')) AS BIGINT)
FROM retail_payment_extract WHERE extract_date = (SELECT max(extract_date) FROM retail_payment_extract)
)
