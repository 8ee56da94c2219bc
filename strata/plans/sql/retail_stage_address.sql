-- Final retail address stage in closed form, for DuckDB over the extract table.
-- Column types, text limits and required columns as the stage contract states
-- them. A day is applied when every value converts, the file is non-empty, its
-- keys are unique and non-null, required columns are present and text fits;
-- each key holds the row of its latest applied day, created by its first.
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
