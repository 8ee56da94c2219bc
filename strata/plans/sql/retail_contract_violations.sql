-- Per retail file and contract rule, the lines breaking it (after token nulling);
-- only counts above zero.
WITH customers_lines AS (
    SELECT extract_date,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE first_name END AS first_name,
        CASE WHEN last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE last_name END AS last_name,
        CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gender END AS gender,
        CASE WHEN date_of_birth IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date_of_birth END AS date_of_birth,
        CASE WHEN registration_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE registration_date END AS registration_date,
        CASE WHEN customer_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_type END AS customer_type,
        CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_customer_extract
),
customers_repeated AS (
    SELECT extract_date AS r_day, customer_id AS r_key FROM customers_lines WHERE customer_id IS NOT NULL GROUP BY extract_date, customer_id HAVING count(*) > 1
),
customers_flagged AS (
    SELECT l.extract_date, l.customer_id,
           (customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(first_name)) > 100, false) OR coalesce(length(rtrim(last_name)) > 100, false) OR coalesce(length(rtrim(gender)) > 10, false) OR coalesce(length(rtrim(customer_type)) > 20, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((date_of_birth IS NOT NULL AND NOT (regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date_of_birth AS DATE) IS NOT NULL) AND NOT coalesce(false, false)) OR (registration_date IS NOT NULL AND NOT (regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(registration_date AS DATE) IS NOT NULL) AND NOT coalesce(false, false))) AS bad_type,
           (false) AS overflow
    FROM customers_lines l LEFT JOIN customers_repeated r ON r.r_day = l.extract_date AND r.r_key = l.customer_id
),
contact_lines AS (
    SELECT extract_date,
        CASE WHEN contact_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_id END AS contact_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE email END AS email,
        CASE WHEN phone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE phone END AS phone,
        CASE WHEN contact_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_type END AS contact_type,
        CASE WHEN is_verified IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_verified END AS is_verified,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_contact_extract
),
contact_repeated AS (
    SELECT extract_date AS r_day, contact_id AS r_key FROM contact_lines WHERE contact_id IS NOT NULL GROUP BY extract_date, contact_id HAVING count(*) > 1
),
contact_flagged AS (
    SELECT l.extract_date, l.contact_id,
           (contact_id IS NULL OR customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(email)) > 100, false) OR coalesce(length(rtrim(phone)) > 15, false) OR coalesce(length(rtrim(contact_type)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((is_verified IS NOT NULL AND NOT (is_verified IN ('true', 'false')) AND NOT coalesce(false, false))) AS bad_type,
           (false) AS overflow
    FROM contact_lines l LEFT JOIN contact_repeated r ON r.r_day = l.extract_date AND r.r_key = l.contact_id
),
address_lines AS (
    SELECT extract_date,
        CASE WHEN address_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_id END AS address_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN contact_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_id END AS contact_id,
        CASE WHEN address_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_type END AS address_type,
        CASE WHEN address_line1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_line1 END AS address_line1,
        CASE WHEN address_line2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_line2 END AS address_line2,
        CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE city END AS city,
        CASE WHEN state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE state END AS state,
        CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE country END AS country,
        CASE WHEN postal_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE postal_code END AS postal_code,
        CASE WHEN is_default IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_default END AS is_default,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_address_extract
),
address_repeated AS (
    SELECT extract_date AS r_day, address_id AS r_key FROM address_lines WHERE address_id IS NOT NULL GROUP BY extract_date, address_id HAVING count(*) > 1
),
address_flagged AS (
    SELECT l.extract_date, l.address_id,
           (address_id IS NULL OR customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(address_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(address_type)) > 20, false) OR coalesce(length(rtrim(address_line1)) > 200, false) OR coalesce(length(rtrim(address_line2)) > 200, false) OR coalesce(length(rtrim(city)) > 100, false) OR coalesce(length(rtrim(state)) > 100, false) OR coalesce(length(rtrim(country)) > 100, false) OR coalesce(length(rtrim(postal_code)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((is_default IS NOT NULL AND NOT (is_default IN ('true', 'false')) AND NOT coalesce(false, false))) AS bad_type,
           (false) AS overflow
    FROM address_lines l LEFT JOIN address_repeated r ON r.r_day = l.extract_date AND r.r_key = l.address_id
),
products_lines AS (
    SELECT extract_date,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
        CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category,
        CASE WHEN brand IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE brand END AS brand,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN available_quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE available_quantity END AS available_quantity,
        CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_product_extract
),
products_repeated AS (
    SELECT extract_date AS r_day, product_id AS r_key FROM products_lines WHERE product_id IS NOT NULL GROUP BY extract_date, product_id HAVING count(*) > 1
),
products_flagged AS (
    SELECT l.extract_date, l.product_id,
           (product_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(product_id)) > 36, false) OR coalesce(length(rtrim(name)) > 200, false) OR coalesce(length(rtrim(category)) > 100, false) OR coalesce(length(rtrim(brand)) > 100, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((unit_price IS NOT NULL AND NOT (regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL), false)) OR (available_quantity IS NOT NULL AND NOT (regexp_full_match(available_quantity, '[+-]?[0-9]+') AND try_cast(available_quantity AS INTEGER) IS NOT NULL) AND NOT coalesce(false, false))) AS bad_type,
           ((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL)) AS overflow
    FROM products_lines l LEFT JOIN products_repeated r ON r.r_day = l.extract_date AND r.r_key = l.product_id
),
orders_lines AS (
    SELECT extract_date,
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_date END AS order_date,
        CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_status END AS order_status,
        CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_order_extract
),
orders_repeated AS (
    SELECT extract_date AS r_day, order_id AS r_key FROM orders_lines WHERE order_id IS NOT NULL GROUP BY extract_date, order_id HAVING count(*) > 1
),
orders_flagged AS (
    SELECT l.extract_date, l.order_id,
           (order_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(product_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(order_status)) > 20, false) OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND NOT coalesce(false, false)) OR (quantity IS NOT NULL AND NOT (regexp_full_match(quantity, '[+-]?[0-9]+') AND try_cast(quantity AS INTEGER) IS NOT NULL) AND NOT coalesce(false, false)) OR (unit_price IS NOT NULL AND NOT (regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL), false)) OR (total_amount IS NOT NULL AND NOT (regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((total_amount IS NOT NULL AND regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NULL AND try_cast(total_amount AS DECIMAL(38, 2)) IS NOT NULL), false))) AS bad_type,
           ((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL) OR (total_amount IS NOT NULL AND regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NULL AND try_cast(total_amount AS DECIMAL(38, 2)) IS NOT NULL)) AS overflow
    FROM orders_lines l LEFT JOIN orders_repeated r ON r.r_day = l.extract_date AND r.r_key = l.order_id
),
transactions_lines AS (
    SELECT extract_date,
        CASE WHEN transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_id END AS transaction_id,
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN transaction_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_date END AS transaction_date,
        CASE WHEN amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount END AS amount,
        CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN transaction_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_type END AS transaction_type,
        CASE WHEN transaction_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_status END AS transaction_status,
        CASE WHEN payment_gateway IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_gateway END AS payment_gateway,
        CASE WHEN gateway_reference_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gateway_reference_id END AS gateway_reference_id,
        CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE currency END AS currency,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_payment_extract
),
transactions_repeated AS (
    SELECT extract_date AS r_day, transaction_id AS r_key FROM transactions_lines WHERE transaction_id IS NOT NULL GROUP BY extract_date, transaction_id HAVING count(*) > 1
),
transactions_flagged AS (
    SELECT l.extract_date, l.transaction_id,
           (transaction_id IS NULL OR order_id IS NULL OR customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(transaction_id)) > 36, false) OR coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(transaction_type)) > 20, false) OR coalesce(length(rtrim(transaction_status)) > 20, false) OR coalesce(length(rtrim(payment_gateway)) > 50, false) OR coalesce(length(rtrim(gateway_reference_id)) > 100, false) OR coalesce(length(rtrim(currency)) > 10, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((transaction_date IS NOT NULL AND NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND NOT coalesce(false, false)) OR (amount IS NOT NULL AND NOT (regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(amount AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((amount IS NOT NULL AND regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(amount AS DECIMAL(10, 2)) IS NULL AND try_cast(amount AS DECIMAL(38, 2)) IS NOT NULL), false))) AS bad_type,
           ((amount IS NOT NULL AND regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(amount AS DECIMAL(10, 2)) IS NULL AND try_cast(amount AS DECIMAL(38, 2)) IS NOT NULL)) AS overflow
    FROM transactions_lines l LEFT JOIN transactions_repeated r ON r.r_day = l.extract_date AND r.r_key = l.transaction_id
)
SELECT * FROM (
SELECT 'retail_customer_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM customers_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_customer_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM customers_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_customer_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM customers_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_customer_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM customers_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_customer_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM customers_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM contact_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM contact_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM contact_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM contact_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_contact_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM contact_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM address_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM address_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM address_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM address_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_address_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM address_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM products_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM products_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM products_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM products_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_product_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM products_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM orders_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM orders_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM orders_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM orders_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_order_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM orders_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, 'not_null' AS rule, CAST(count(*) FILTER (WHERE not_null) AS BIGINT) AS rows FROM transactions_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, 'repeated_key' AS rule, CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) AS rows FROM transactions_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, 'too_long' AS rule, CAST(count(*) FILTER (WHERE too_long) AS BIGINT) AS rows FROM transactions_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, 'bad_type' AS rule, CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS rows FROM transactions_flagged GROUP BY extract_date
UNION ALL
SELECT 'retail_payment_extract' AS table_name, extract_date, 'overflow' AS rule, CAST(count(*) FILTER (WHERE overflow) AS BIGINT) AS rows FROM transactions_flagged GROUP BY extract_date
) WHERE rows > 0
