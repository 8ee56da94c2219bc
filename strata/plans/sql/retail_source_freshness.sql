-- Freshness of each retail raw table as loaded on the last file day, checked at
-- noon UTC that day (every load succeeds here, so a non-empty file is the newest stamp).
WITH newest AS (
    SELECT 'customers' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_customer_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
    UNION ALL
    SELECT 'contact' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_contact_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
    UNION ALL
    SELECT 'address' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_address_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
    UNION ALL
    SELECT 'products' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_product_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
    UNION ALL
    SELECT 'orders' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_order_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
    UNION ALL
    SELECT 'transactions' AS table_name,
           CASE WHEN count(*) > 0 THEN CAST(max(extract_date) AS TIMESTAMP) END AS max_loaded_at
    FROM retail_payment_extract WHERE extract_date = (SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract))
),
aged AS (
    SELECT table_name, max_loaded_at,
           CAST(epoch(CAST((SELECT max(d) FROM (SELECT max(extract_date) AS d FROM retail_customer_extract UNION ALL SELECT max(extract_date) AS d FROM retail_contact_extract UNION ALL SELECT max(extract_date) AS d FROM retail_address_extract UNION ALL SELECT max(extract_date) AS d FROM retail_product_extract UNION ALL SELECT max(extract_date) AS d FROM retail_order_extract UNION ALL SELECT max(extract_date) AS d FROM retail_payment_extract)) AS TIMESTAMP) + INTERVAL 12 HOUR) - epoch(max_loaded_at) AS BIGINT) AS age_seconds
    FROM newest
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM aged
