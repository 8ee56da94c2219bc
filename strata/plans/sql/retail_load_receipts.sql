-- Rows loaded per retail entity and day over the whole span (every load succeeds
-- here; a day without lines loads 0 rows).
SELECT 'customers' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_customer_extract x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'contact' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_contact_extract x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'address' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_address_extract x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'products' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_product_extract x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'orders' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_order_extract x ON x.extract_date = s.day GROUP BY s.day
UNION ALL
SELECT 'transactions' AS table_name, s.day AS extract_date, CAST(count(x.extract_date) AS BIGINT) AS rows_loaded, 'batch-' || strftime(s.day, '%Y-%m-%d') AS batch_id
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date AS d FROM retail_contact_extract UNION ALL SELECT extract_date AS d FROM retail_address_extract UNION ALL SELECT extract_date AS d FROM retail_product_extract UNION ALL SELECT extract_date AS d FROM retail_order_extract UNION ALL SELECT extract_date AS d FROM retail_payment_extract)) s LEFT JOIN retail_payment_extract x ON x.extract_date = s.day GROUP BY s.day
