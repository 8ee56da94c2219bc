-- Staged orders per customer (the orders stage is computed in closed form first).
WITH stage AS (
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
)
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS amount,
       min(order_date) AS first_order,
       max(order_date) AS last_order
FROM stage
GROUP BY customer_id
