-- Final retail products stage in closed form, for DuckDB over the extract table.
-- Column types, text limits and required columns as the stage contract states
-- them. A day is applied when every value converts, the file is non-empty, its
-- keys are unique and non-null, required columns are present and text fits;
-- each key holds the row of its latest applied day, created by its first.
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
