-- Retail daily run log in closed form: per entity and day, the lines loaded,
-- the rows the stage run selected (the whole day's batch, since every value of
-- these files converts and each day's load is newer than the stage), the outcome
-- and the stage size afterwards (keys first applied on or before the day).
WITH customers_lines AS (
    SELECT
        extract_date,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id_t,
        CASE WHEN first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE first_name END AS first_name_t,
        CASE WHEN last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE last_name END AS last_name_t,
        CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gender END AS gender_t,
        CASE WHEN date_of_birth IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date_of_birth END AS date_of_birth_t,
        CASE WHEN registration_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE registration_date END AS registration_date_t,
        CASE WHEN customer_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_type END AS customer_type_t,
        CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status_t,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system_t,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag_t
    FROM retail_customer_extract
),
customers_typed AS (
    SELECT
        *,
        customer_id_t AS customer_id,
        first_name_t AS first_name,
        last_name_t AS last_name,
        gender_t AS gender,
        CASE WHEN regexp_full_match(date_of_birth_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth_t AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(registration_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(registration_date_t AS DATE) END AS registration_date,
        customer_type_t AS customer_type,
        status_t AS status,
        source_system_t AS source_system,
        dq_flag_t AS dq_flag
    FROM customers_lines
),
customers_flagged AS (
    SELECT t.*,
        ((date_of_birth_t IS NOT NULL AND date_of_birth IS NULL) OR (registration_date_t IS NOT NULL AND registration_date IS NULL)) AS bad_value,
        (customer_id IS NULL) AS missing_required,
        (coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(first_name)) > 100, false) OR coalesce(length(rtrim(last_name)) > 100, false) OR coalesce(length(rtrim(gender)) > 10, false) OR coalesce(length(rtrim(customer_type)) > 20, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
    FROM customers_typed t
),
customers_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, customer_id FROM customers_flagged WHERE customer_id IS NOT NULL GROUP BY extract_date, customer_id HAVING count(*) > 1)
    GROUP BY extract_date
),
customers_days AS (
    SELECT f.extract_date
    FROM customers_flagged f LEFT JOIN customers_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
customers_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM customers_flagged
    GROUP BY extract_date
),
customers_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT customer_id, min(f.extract_date) AS first_day
          FROM customers_flagged f JOIN customers_days d USING (extract_date) GROUP BY customer_id)
    GROUP BY first_day
),
contact_lines AS (
    SELECT
        extract_date,
        CASE WHEN contact_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_id END AS contact_id_t,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id_t,
        CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE email END AS email_t,
        CASE WHEN phone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE phone END AS phone_t,
        CASE WHEN contact_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_type END AS contact_type_t,
        CASE WHEN is_verified IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_verified END AS is_verified_t,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system_t,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag_t
    FROM retail_contact_extract
),
contact_typed AS (
    SELECT
        *,
        contact_id_t AS contact_id,
        customer_id_t AS customer_id,
        email_t AS email,
        phone_t AS phone,
        contact_type_t AS contact_type,
        CASE WHEN is_verified_t = 'true' THEN true WHEN is_verified_t = 'false' THEN false END AS is_verified,
        source_system_t AS source_system,
        dq_flag_t AS dq_flag
    FROM contact_lines
),
contact_flagged AS (
    SELECT t.*,
        ((is_verified_t IS NOT NULL AND is_verified IS NULL)) AS bad_value,
        (contact_id IS NULL OR customer_id IS NULL) AS missing_required,
        (coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(email)) > 100, false) OR coalesce(length(rtrim(phone)) > 15, false) OR coalesce(length(rtrim(contact_type)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
    FROM contact_typed t
),
contact_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, contact_id FROM contact_flagged WHERE contact_id IS NOT NULL GROUP BY extract_date, contact_id HAVING count(*) > 1)
    GROUP BY extract_date
),
contact_days AS (
    SELECT f.extract_date
    FROM contact_flagged f LEFT JOIN contact_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
contact_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM contact_flagged
    GROUP BY extract_date
),
contact_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT contact_id, min(f.extract_date) AS first_day
          FROM contact_flagged f JOIN contact_days d USING (extract_date) GROUP BY contact_id)
    GROUP BY first_day
),
address_lines AS (
    SELECT
        extract_date,
        CASE WHEN address_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_id END AS address_id_t,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id_t,
        CASE WHEN contact_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE contact_id END AS contact_id_t,
        CASE WHEN address_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_type END AS address_type_t,
        CASE WHEN address_line1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_line1 END AS address_line1_t,
        CASE WHEN address_line2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_line2 END AS address_line2_t,
        CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE city END AS city_t,
        CASE WHEN state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE state END AS state_t,
        CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE country END AS country_t,
        CASE WHEN postal_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE postal_code END AS postal_code_t,
        CASE WHEN is_default IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_default END AS is_default_t,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system_t,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag_t
    FROM retail_address_extract
),
address_typed AS (
    SELECT
        *,
        address_id_t AS address_id,
        customer_id_t AS customer_id,
        contact_id_t AS contact_id,
        address_type_t AS address_type,
        address_line1_t AS address_line1,
        address_line2_t AS address_line2,
        city_t AS city,
        state_t AS state,
        country_t AS country,
        postal_code_t AS postal_code,
        CASE WHEN is_default_t = 'true' THEN true WHEN is_default_t = 'false' THEN false END AS is_default,
        source_system_t AS source_system,
        dq_flag_t AS dq_flag
    FROM address_lines
),
address_flagged AS (
    SELECT t.*,
        ((is_default_t IS NOT NULL AND is_default IS NULL)) AS bad_value,
        (address_id IS NULL OR customer_id IS NULL) AS missing_required,
        (coalesce(length(rtrim(address_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(address_type)) > 20, false) OR coalesce(length(rtrim(address_line1)) > 200, false) OR coalesce(length(rtrim(address_line2)) > 200, false) OR coalesce(length(rtrim(city)) > 100, false) OR coalesce(length(rtrim(state)) > 100, false) OR coalesce(length(rtrim(country)) > 100, false) OR coalesce(length(rtrim(postal_code)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
    FROM address_typed t
),
address_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, address_id FROM address_flagged WHERE address_id IS NOT NULL GROUP BY extract_date, address_id HAVING count(*) > 1)
    GROUP BY extract_date
),
address_days AS (
    SELECT f.extract_date
    FROM address_flagged f LEFT JOIN address_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
address_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM address_flagged
    GROUP BY extract_date
),
address_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT address_id, min(f.extract_date) AS first_day
          FROM address_flagged f JOIN address_days d USING (extract_date) GROUP BY address_id)
    GROUP BY first_day
),
products_lines AS (
    SELECT
        extract_date,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id_t,
        CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name_t,
        CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category_t,
        CASE WHEN brand IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE brand END AS brand_t,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price_t,
        CASE WHEN available_quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE available_quantity END AS available_quantity_t,
        CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status_t,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system_t,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag_t
    FROM retail_product_extract
),
products_typed AS (
    SELECT
        *,
        product_id_t AS product_id,
        name_t AS name,
        category_t AS category,
        brand_t AS brand,
        CASE WHEN regexp_full_match(unit_price_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(unit_price_t AS DECIMAL(10, 2)) END AS unit_price,
        CASE WHEN regexp_full_match(available_quantity_t, '[+-]?[0-9]+') THEN try_cast(available_quantity_t AS INTEGER) END AS available_quantity,
        status_t AS status,
        source_system_t AS source_system,
        dq_flag_t AS dq_flag
    FROM products_lines
),
products_flagged AS (
    SELECT t.*,
        ((unit_price_t IS NOT NULL AND unit_price IS NULL) OR (available_quantity_t IS NOT NULL AND available_quantity IS NULL)) AS bad_value,
        (product_id IS NULL) AS missing_required,
        (coalesce(length(rtrim(product_id)) > 36, false) OR coalesce(length(rtrim(name)) > 200, false) OR coalesce(length(rtrim(category)) > 100, false) OR coalesce(length(rtrim(brand)) > 100, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
    FROM products_typed t
),
products_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, product_id FROM products_flagged WHERE product_id IS NOT NULL GROUP BY extract_date, product_id HAVING count(*) > 1)
    GROUP BY extract_date
),
products_days AS (
    SELECT f.extract_date
    FROM products_flagged f LEFT JOIN products_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
products_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM products_flagged
    GROUP BY extract_date
),
products_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT product_id, min(f.extract_date) AS first_day
          FROM products_flagged f JOIN products_days d USING (extract_date) GROUP BY product_id)
    GROUP BY first_day
),
orders_lines AS (
    SELECT
        extract_date,
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_date END AS order_date_t,
        CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity_t,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price_t,
        CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount_t,
        CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_status END AS order_status,
        CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_order_extract
),
orders_typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_date_t, '%Y-%m-%d %H:%M:%S') END AS order_date,
        CASE WHEN regexp_full_match(quantity_t, '[+-]?[0-9]+') THEN try_cast(quantity_t AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(unit_price_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(unit_price_t AS DECIMAL(10, 2)) END AS unit_price,
        CASE WHEN regexp_full_match(total_amount_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(total_amount_t AS DECIMAL(10, 2)) END AS total_amount
    FROM orders_lines
),
orders_flagged AS (
    SELECT
        *,
        (order_date_t IS NOT NULL AND order_date IS NULL)
            OR (quantity_t IS NOT NULL AND quantity IS NULL)
            OR (unit_price_t IS NOT NULL AND unit_price IS NULL)
            OR (total_amount_t IS NOT NULL AND total_amount IS NULL) AS bad_value,
        order_id IS NULL OR product_id IS NULL OR customer_id IS NULL AS missing_required,
        coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(product_id)) > 36, false)
            OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(order_status)) > 20, false)
            OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false)
            OR coalesce(length(rtrim(dq_flag)) > 20, false) AS too_long
    FROM orders_typed
),
orders_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, order_id FROM orders_flagged WHERE order_id IS NOT NULL
          GROUP BY extract_date, order_id HAVING count(*) > 1)
    GROUP BY extract_date
),
orders_days AS (
    SELECT f.extract_date
    FROM orders_flagged f LEFT JOIN orders_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
orders_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM orders_flagged
    GROUP BY extract_date
),
orders_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT order_id, min(f.extract_date) AS first_day
          FROM orders_flagged f JOIN orders_days d USING (extract_date) GROUP BY order_id)
    GROUP BY first_day
),
transactions_lines AS (
    SELECT
        extract_date,
        CASE WHEN transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_id END AS transaction_id_t,
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id_t,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id_t,
        CASE WHEN transaction_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_date END AS transaction_date_t,
        CASE WHEN amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount END AS amount_t,
        CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method_t,
        CASE WHEN transaction_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_type END AS transaction_type_t,
        CASE WHEN transaction_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_status END AS transaction_status_t,
        CASE WHEN payment_gateway IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_gateway END AS payment_gateway_t,
        CASE WHEN gateway_reference_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gateway_reference_id END AS gateway_reference_id_t,
        CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE currency END AS currency_t,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system_t,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag_t
    FROM retail_payment_extract
),
transactions_typed AS (
    SELECT
        *,
        transaction_id_t AS transaction_id,
        order_id_t AS order_id,
        customer_id_t AS customer_id,
        CASE WHEN regexp_full_match(transaction_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(transaction_date_t, '%Y-%m-%d %H:%M:%S') END AS transaction_date,
        CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(amount_t AS DECIMAL(10, 2)) END AS amount,
        payment_method_t AS payment_method,
        transaction_type_t AS transaction_type,
        transaction_status_t AS transaction_status,
        payment_gateway_t AS payment_gateway,
        gateway_reference_id_t AS gateway_reference_id,
        currency_t AS currency,
        source_system_t AS source_system,
        dq_flag_t AS dq_flag
    FROM transactions_lines
),
transactions_flagged AS (
    SELECT t.*,
        ((transaction_date_t IS NOT NULL AND transaction_date IS NULL) OR (amount_t IS NOT NULL AND amount IS NULL)) AS bad_value,
        (transaction_id IS NULL OR order_id IS NULL OR customer_id IS NULL) AS missing_required,
        (coalesce(length(rtrim(transaction_id)) > 36, false) OR coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(transaction_type)) > 20, false) OR coalesce(length(rtrim(transaction_status)) > 20, false) OR coalesce(length(rtrim(payment_gateway)) > 50, false) OR coalesce(length(rtrim(gateway_reference_id)) > 100, false) OR coalesce(length(rtrim(currency)) > 10, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
    FROM transactions_typed t
),
transactions_repeats AS (
    SELECT extract_date, count(*) AS repeated
    FROM (SELECT extract_date, transaction_id FROM transactions_flagged WHERE transaction_id IS NOT NULL GROUP BY extract_date, transaction_id HAVING count(*) > 1)
    GROUP BY extract_date
),
transactions_days AS (
    SELECT f.extract_date
    FROM transactions_flagged f LEFT JOIN transactions_repeats r USING (extract_date)
    GROUP BY f.extract_date
    HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
       AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
       AND coalesce(max(r.repeated), 0) = 0
),
transactions_per_day AS (
    SELECT extract_date, count(*) AS lines
    FROM transactions_flagged
    GROUP BY extract_date
),
transactions_new_keys AS (
    SELECT first_day AS extract_date, count(*) AS new_keys
    FROM (SELECT transaction_id, min(f.extract_date) AS first_day
          FROM transactions_flagged f JOIN transactions_days d USING (extract_date) GROUP BY transaction_id)
    GROUP BY first_day
),
span AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT extract_date AS d FROM retail_customer_extract UNION ALL SELECT extract_date FROM retail_contact_extract
          UNION ALL SELECT extract_date FROM retail_address_extract UNION ALL SELECT extract_date FROM retail_product_extract
          UNION ALL SELECT extract_date FROM retail_order_extract UNION ALL SELECT extract_date FROM retail_payment_extract)
)
SELECT 'customers' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM customers_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM customers_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN customers_per_day p ON p.extract_date = s.day
UNION ALL
SELECT 'contact' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM contact_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM contact_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN contact_per_day p ON p.extract_date = s.day
UNION ALL
SELECT 'address' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM address_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM address_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN address_per_day p ON p.extract_date = s.day
UNION ALL
SELECT 'products' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM products_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM products_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN products_per_day p ON p.extract_date = s.day
UNION ALL
SELECT 'orders' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM orders_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM orders_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN orders_per_day p ON p.extract_date = s.day
UNION ALL
SELECT 'transactions' AS table_name, s.day AS extract_date,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS batch_rows,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN s.day IN (SELECT extract_date FROM transactions_days) THEN 'merged'
            ELSE 'rejected' END AS outcome,
       CAST(coalesce((SELECT sum(new_keys) FROM transactions_new_keys k WHERE k.extract_date <= s.day), 0) AS BIGINT) AS stage_rows
FROM span s LEFT JOIN transactions_per_day p ON p.extract_date = s.day
