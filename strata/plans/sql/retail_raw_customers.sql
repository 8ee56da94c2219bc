-- The customers raw table as loaded for the last file day: every line, tokens as NULL,
-- values converted by name, six audit columns (every value of these files converts).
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
)
SELECT
    customer_id,
    first_name,
    last_name,
    gender,
    date_of_birth,
    registration_date,
    customer_type,
    status,
    source_system,
    dq_flag,
    CAST(extract_date AS TIMESTAMP) AS dw_created_date,
    CAST(extract_date AS TIMESTAMP) AS dw_modified_date,
    'ingest' AS dw_created_by,
    'ingest' AS dw_modified_by,
    'load-' || strftime(extract_date, '%Y-%m-%d') AS run_id,
    'batch-' || strftime(extract_date, '%Y-%m-%d') AS batch_id
FROM typed
WHERE extract_date = (SELECT max(extract_date) FROM retail_customer_extract)
