-- Staged references matching no staged key, per reference (stages in closed form).
WITH cu AS (
    WITH lines AS (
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
    typed AS (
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
        FROM lines
    ),
    flagged AS (
        SELECT t.*,
            ((date_of_birth_t IS NOT NULL AND date_of_birth IS NULL) OR (registration_date_t IS NOT NULL AND registration_date IS NULL)) AS bad_value,
            (customer_id IS NULL) AS missing_required,
            (coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(first_name)) > 100, false) OR coalesce(length(rtrim(last_name)) > 100, false) OR coalesce(length(rtrim(gender)) > 10, false) OR coalesce(length(rtrim(customer_type)) > 20, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
        FROM typed t
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, customer_id FROM flagged WHERE customer_id IS NOT NULL GROUP BY extract_date, customer_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY customer_id) AS first_day,
               row_number() OVER (PARTITION BY customer_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        CASE WHEN length(customer_id) > 36 THEN substring(customer_id, 1, 36) ELSE customer_id END AS customer_id,
        CASE WHEN length(first_name) > 100 THEN substring(first_name, 1, 100) ELSE first_name END AS first_name,
        CASE WHEN length(last_name) > 100 THEN substring(last_name, 1, 100) ELSE last_name END AS last_name,
        CASE WHEN length(gender) > 10 THEN substring(gender, 1, 10) ELSE gender END AS gender,
        date_of_birth,
        registration_date,
        CASE WHEN length(customer_type) > 20 THEN substring(customer_type, 1, 20) ELSE customer_type END AS customer_type,
        CASE WHEN length(status) > 20 THEN substring(status, 1, 20) ELSE status END AS status,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
),
c AS (
    WITH lines AS (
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
    typed AS (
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
        FROM lines
    ),
    flagged AS (
        SELECT t.*,
            ((is_verified_t IS NOT NULL AND is_verified IS NULL)) AS bad_value,
            (contact_id IS NULL OR customer_id IS NULL) AS missing_required,
            (coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(email)) > 100, false) OR coalesce(length(rtrim(phone)) > 15, false) OR coalesce(length(rtrim(contact_type)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
        FROM typed t
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, contact_id FROM flagged WHERE contact_id IS NOT NULL GROUP BY extract_date, contact_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY contact_id) AS first_day,
               row_number() OVER (PARTITION BY contact_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        CASE WHEN length(contact_id) > 36 THEN substring(contact_id, 1, 36) ELSE contact_id END AS contact_id,
        CASE WHEN length(customer_id) > 36 THEN substring(customer_id, 1, 36) ELSE customer_id END AS customer_id,
        CASE WHEN length(email) > 100 THEN substring(email, 1, 100) ELSE email END AS email,
        CASE WHEN length(phone) > 15 THEN substring(phone, 1, 15) ELSE phone END AS phone,
        CASE WHEN length(contact_type) > 20 THEN substring(contact_type, 1, 20) ELSE contact_type END AS contact_type,
        is_verified,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
),
a AS (
    WITH lines AS (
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
    typed AS (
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
        FROM lines
    ),
    flagged AS (
        SELECT t.*,
            ((is_default_t IS NOT NULL AND is_default IS NULL)) AS bad_value,
            (address_id IS NULL OR customer_id IS NULL) AS missing_required,
            (coalesce(length(rtrim(address_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(contact_id)) > 36, false) OR coalesce(length(rtrim(address_type)) > 20, false) OR coalesce(length(rtrim(address_line1)) > 200, false) OR coalesce(length(rtrim(address_line2)) > 200, false) OR coalesce(length(rtrim(city)) > 100, false) OR coalesce(length(rtrim(state)) > 100, false) OR coalesce(length(rtrim(country)) > 100, false) OR coalesce(length(rtrim(postal_code)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
        FROM typed t
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, address_id FROM flagged WHERE address_id IS NOT NULL GROUP BY extract_date, address_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY address_id) AS first_day,
               row_number() OVER (PARTITION BY address_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        CASE WHEN length(address_id) > 36 THEN substring(address_id, 1, 36) ELSE address_id END AS address_id,
        CASE WHEN length(customer_id) > 36 THEN substring(customer_id, 1, 36) ELSE customer_id END AS customer_id,
        CASE WHEN length(contact_id) > 36 THEN substring(contact_id, 1, 36) ELSE contact_id END AS contact_id,
        CASE WHEN length(address_type) > 20 THEN substring(address_type, 1, 20) ELSE address_type END AS address_type,
        CASE WHEN length(address_line1) > 200 THEN substring(address_line1, 1, 200) ELSE address_line1 END AS address_line1,
        CASE WHEN length(address_line2) > 200 THEN substring(address_line2, 1, 200) ELSE address_line2 END AS address_line2,
        CASE WHEN length(city) > 100 THEN substring(city, 1, 100) ELSE city END AS city,
        CASE WHEN length(state) > 100 THEN substring(state, 1, 100) ELSE state END AS state,
        CASE WHEN length(country) > 100 THEN substring(country, 1, 100) ELSE country END AS country,
        CASE WHEN length(postal_code) > 20 THEN substring(postal_code, 1, 20) ELSE postal_code END AS postal_code,
        is_default,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
),
p AS (
    WITH lines AS (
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
    typed AS (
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
        FROM lines
    ),
    flagged AS (
        SELECT t.*,
            ((unit_price_t IS NOT NULL AND unit_price IS NULL) OR (available_quantity_t IS NOT NULL AND available_quantity IS NULL)) AS bad_value,
            (product_id IS NULL) AS missing_required,
            (coalesce(length(rtrim(product_id)) > 36, false) OR coalesce(length(rtrim(name)) > 200, false) OR coalesce(length(rtrim(category)) > 100, false) OR coalesce(length(rtrim(brand)) > 100, false) OR coalesce(length(rtrim(status)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
        FROM typed t
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, product_id FROM flagged WHERE product_id IS NOT NULL GROUP BY extract_date, product_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY product_id) AS first_day,
               row_number() OVER (PARTITION BY product_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        CASE WHEN length(product_id) > 36 THEN substring(product_id, 1, 36) ELSE product_id END AS product_id,
        CASE WHEN length(name) > 200 THEN substring(name, 1, 200) ELSE name END AS name,
        CASE WHEN length(category) > 100 THEN substring(category, 1, 100) ELSE category END AS category,
        CASE WHEN length(brand) > 100 THEN substring(brand, 1, 100) ELSE brand END AS brand,
        unit_price,
        available_quantity,
        CASE WHEN length(status) > 20 THEN substring(status, 1, 20) ELSE status END AS status,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
),
o AS (
    WITH lines AS (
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
    typed AS (
        SELECT
            *,
            CASE WHEN regexp_full_match(order_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(order_date_t, '%Y-%m-%d %H:%M:%S') END AS order_date,
            CASE WHEN regexp_full_match(quantity_t, '[+-]?[0-9]+') THEN try_cast(quantity_t AS INTEGER) END AS quantity,
            CASE WHEN regexp_full_match(unit_price_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(unit_price_t AS DECIMAL(10, 2)) END AS unit_price,
            CASE WHEN regexp_full_match(total_amount_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(total_amount_t AS DECIMAL(10, 2)) END AS total_amount
        FROM lines
    ),
    flagged AS (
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
        FROM typed
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, order_id FROM flagged WHERE order_id IS NOT NULL
              GROUP BY extract_date, order_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY order_id) AS first_day,
               row_number() OVER (PARTITION BY order_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        order_id, product_id, customer_id,
        order_date, quantity, unit_price, total_amount,
        CASE WHEN length(order_status) > 20 THEN substring(order_status, 1, 20) ELSE order_status END AS order_status,
        CASE WHEN length(payment_method) > 20 THEN substring(payment_method, 1, 20) ELSE payment_method END AS payment_method,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
),
t AS (
    WITH lines AS (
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
    typed AS (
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
        FROM lines
    ),
    flagged AS (
        SELECT t.*,
            ((transaction_date_t IS NOT NULL AND transaction_date IS NULL) OR (amount_t IS NOT NULL AND amount IS NULL)) AS bad_value,
            (transaction_id IS NULL OR order_id IS NULL OR customer_id IS NULL) AS missing_required,
            (coalesce(length(rtrim(transaction_id)) > 36, false) OR coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(transaction_type)) > 20, false) OR coalesce(length(rtrim(transaction_status)) > 20, false) OR coalesce(length(rtrim(payment_gateway)) > 50, false) OR coalesce(length(rtrim(gateway_reference_id)) > 100, false) OR coalesce(length(rtrim(currency)) > 10, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long
        FROM typed t
    ),
    repeats AS (
        SELECT extract_date, count(*) AS repeated
        FROM (SELECT extract_date, transaction_id FROM flagged WHERE transaction_id IS NOT NULL GROUP BY extract_date, transaction_id HAVING count(*) > 1)
        GROUP BY extract_date
    ),
    days AS (
        SELECT f.extract_date
        FROM flagged f LEFT JOIN repeats r USING (extract_date)
        GROUP BY f.extract_date
        HAVING sum(CASE WHEN bad_value THEN 1 ELSE 0 END) = 0
           AND sum(CASE WHEN missing_required OR too_long THEN 1 ELSE 0 END) = 0
           AND coalesce(max(r.repeated), 0) = 0
    ),
    applied AS (
        SELECT f.*,
               min(f.extract_date) OVER (PARTITION BY transaction_id) AS first_day,
               row_number() OVER (PARTITION BY transaction_id ORDER BY f.extract_date DESC) AS newest
        FROM flagged f JOIN days d USING (extract_date)
    )
    SELECT
        CASE WHEN length(transaction_id) > 36 THEN substring(transaction_id, 1, 36) ELSE transaction_id END AS transaction_id,
        CASE WHEN length(order_id) > 36 THEN substring(order_id, 1, 36) ELSE order_id END AS order_id,
        CASE WHEN length(customer_id) > 36 THEN substring(customer_id, 1, 36) ELSE customer_id END AS customer_id,
        transaction_date,
        amount,
        CASE WHEN length(payment_method) > 20 THEN substring(payment_method, 1, 20) ELSE payment_method END AS payment_method,
        CASE WHEN length(transaction_type) > 20 THEN substring(transaction_type, 1, 20) ELSE transaction_type END AS transaction_type,
        CASE WHEN length(transaction_status) > 20 THEN substring(transaction_status, 1, 20) ELSE transaction_status END AS transaction_status,
        CASE WHEN length(payment_gateway) > 50 THEN substring(payment_gateway, 1, 50) ELSE payment_gateway END AS payment_gateway,
        CASE WHEN length(gateway_reference_id) > 100 THEN substring(gateway_reference_id, 1, 100) ELSE gateway_reference_id END AS gateway_reference_id,
        CASE WHEN length(currency) > 10 THEN substring(currency, 1, 10) ELSE currency END AS currency,
        CASE WHEN length(source_system) > 50 THEN substring(source_system, 1, 50) ELSE source_system END AS source_system,
        CASE WHEN length(dq_flag) > 20 THEN substring(dq_flag, 1, 20) ELSE dq_flag END AS dq_flag,
        CAST(first_day AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_created_date,
        CAST(extract_date AS TIMESTAMP) + INTERVAL 1 HOUR AS dw_modified_date,
        'stage' AS dw_created_by,
        'stage' AS dw_modified_by,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
        'stage-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
    FROM applied
    WHERE newest = 1
)
SELECT 'contact' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.customer_id) AS BIGINT) AS orphan_values
FROM c x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM cu WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'address' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.customer_id) AS BIGINT) AS orphan_values
FROM a x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM cu WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'address' AS table_name, 'contact_id' AS column_name, 'contact' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.contact_id) AS BIGINT) AS orphan_values
FROM a x WHERE x.contact_id IS NOT NULL AND x.contact_id NOT IN (SELECT contact_id FROM c WHERE contact_id IS NOT NULL)
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.customer_id) AS BIGINT) AS orphan_values
FROM o x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM cu WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'orders' AS table_name, 'product_id' AS column_name, 'products' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.product_id) AS BIGINT) AS orphan_values
FROM o x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'transactions' AS table_name, 'order_id' AS column_name, 'orders' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.order_id) AS BIGINT) AS orphan_values
FROM t x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'transactions' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.customer_id) AS BIGINT) AS orphan_values
FROM t x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM cu WHERE customer_id IS NOT NULL)
