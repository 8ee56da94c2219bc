-- Final retail contact stage in closed form, for DuckDB over the extract table.
-- Column types, text limits and required columns as the stage contract states
-- them. A day is applied when every value converts, the file is non-empty, its
-- keys are unique and non-null, required columns are present and text fits;
-- each key holds the row of its latest applied day, created by its first.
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
