-- Each staged order's total against its successful payments and refunds
-- (both stages in closed form first).
WITH o AS (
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
),
paid AS (
    SELECT order_id,
           sum(CASE WHEN lower(trim(transaction_type)) = 'payment' AND lower(trim(transaction_status)) = 'success' THEN amount END) AS paid,
           sum(CASE WHEN lower(trim(transaction_type)) = 'refund' OR lower(trim(transaction_status)) = 'refunded' THEN amount END) AS refunded
    FROM t GROUP BY order_id
),
j AS (
    SELECT o.order_id, o.total_amount,
           CAST(coalesce(paid, 0) AS DECIMAL(20, 2)) AS paid_amount,
           CAST(coalesce(refunded, 0) AS DECIMAL(20, 2)) AS refunded_amount
    FROM o LEFT JOIN paid USING (order_id)
)
SELECT order_id, total_amount, paid_amount, refunded_amount,
       CAST(total_amount - paid_amount + refunded_amount AS DECIMAL(20, 2)) AS balance,
       CASE WHEN total_amount IS NULL THEN NULL
            WHEN total_amount - paid_amount + refunded_amount = 0 THEN 'settled'
            WHEN total_amount - paid_amount + refunded_amount > 0 THEN 'due' ELSE 'excess' END AS outcome
FROM j
