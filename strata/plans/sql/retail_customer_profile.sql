-- One row per staged customer with contact counts and the default address city
-- (stages in closed form).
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
cc AS (SELECT customer_id, count(*) AS contacts, count(*) FILTER (WHERE is_verified) AS verified FROM c GROUP BY customer_id),
aa AS (SELECT customer_id, count(*) AS addresses,
              arg_min(city, CAST(address_id AS BLOB)) FILTER (WHERE is_default) AS default_city
       FROM a GROUP BY customer_id)
SELECT cu.customer_id, cu.first_name, cu.last_name, cu.status,
       CAST(coalesce(cc.contacts, 0) AS BIGINT) AS contacts,
       CAST(coalesce(cc.verified, 0) AS BIGINT) AS verified_contacts,
       CAST(coalesce(aa.addresses, 0) AS BIGINT) AS addresses,
       aa.default_city
FROM cu LEFT JOIN cc USING (customer_id) LEFT JOIN aa USING (customer_id)
