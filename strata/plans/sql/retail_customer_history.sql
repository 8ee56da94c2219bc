-- Type-2 history of retail customers in closed form. The stage changes a key's
-- row only on applied days that carry it and a snapshot runs at 02:00 after
-- every daily run, so a version opens on an applied day exactly when the
-- tracked columns (status, customer_type) differ, NULL equal only to NULL, from
-- the key's previous applied row; the version holds that day's stage row.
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
),
stage_rows AS (
SELECT
    *,
    CAST(extract_date AS TIMESTAMP) + INTERVAL 2 HOUR AS snap
FROM (
SELECT extract_date,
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
)
),
sequenced AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(customer_type) OVER w AS prev_customer_type, row_number() OVER w AS seq
    FROM stage_rows
    WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
),
versions AS (
    SELECT * FROM sequenced WHERE seq = 1 OR status IS DISTINCT FROM prev_status OR customer_type IS DISTINCT FROM prev_customer_type
)
SELECT * EXCLUDE (extract_date, snap, seq, prev_status, prev_customer_type),
       md5(customer_id || '|' || strftime(snap, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       snap AS updated_at,
       snap AS valid_from,
       lead(snap) OVER (PARTITION BY customer_id ORDER BY snap) AS valid_to
FROM versions
