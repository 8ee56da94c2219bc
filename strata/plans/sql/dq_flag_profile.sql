-- Source quality labels per retail file, as written.
SELECT 'retail_customer_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_customer_extract
GROUP BY extract_date, dq_flag
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_contact_extract
GROUP BY extract_date, dq_flag
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_address_extract
GROUP BY extract_date, dq_flag
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_product_extract
GROUP BY extract_date, dq_flag
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_order_extract
GROUP BY extract_date, dq_flag
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, dq_flag, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN dq_flag IS NULL THEN NULL ELSE dq_flag IN ('valid', 'invalid', 'duplicate') END AS accepted
FROM retail_payment_extract
GROUP BY extract_date, dq_flag
