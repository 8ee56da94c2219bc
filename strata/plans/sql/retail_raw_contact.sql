-- The contact raw table as loaded for the last file day: every line, tokens as NULL,
-- values converted by name, six audit columns (every value of these files converts).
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
)
SELECT
    contact_id,
    customer_id,
    email,
    phone,
    contact_type,
    is_verified,
    source_system,
    dq_flag,
    CAST(extract_date AS TIMESTAMP) AS dw_created_date,
    CAST(extract_date AS TIMESTAMP) AS dw_modified_date,
    'ingest' AS dw_created_by,
    'ingest' AS dw_modified_by,
    'load-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
    'batch-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
FROM typed
WHERE extract_date = (SELECT max(extract_date) FROM retail_contact_extract)
