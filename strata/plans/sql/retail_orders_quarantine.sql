-- Order lines set aside by the quarantine, with the first rule each breaks.
WITH lines AS (
    SELECT extract_date,
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_date END AS order_date,
        CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE order_status END AS order_status,
        CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN source_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        CASE WHEN dq_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dq_flag END AS dq_flag
    FROM retail_order_extract
),
repeated AS (
    SELECT extract_date AS r_day, order_id AS r_key FROM lines WHERE order_id IS NOT NULL GROUP BY extract_date, order_id HAVING count(*) > 1
),
flagged AS (
    SELECT l.extract_date, l.order_id,
           (order_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS not_null,
           r.r_key IS NOT NULL AS repeated_key,
           (coalesce(length(rtrim(order_id)) > 36, false) OR coalesce(length(rtrim(product_id)) > 36, false) OR coalesce(length(rtrim(customer_id)) > 36, false) OR coalesce(length(rtrim(order_status)) > 20, false) OR coalesce(length(rtrim(payment_method)) > 20, false) OR coalesce(length(rtrim(source_system)) > 50, false) OR coalesce(length(rtrim(dq_flag)) > 20, false)) AS too_long,
           ((order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND NOT coalesce(false, false)) OR (quantity IS NOT NULL AND NOT (regexp_full_match(quantity, '[+-]?[0-9]+') AND try_cast(quantity AS INTEGER) IS NOT NULL) AND NOT coalesce(false, false)) OR (unit_price IS NOT NULL AND NOT (regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL), false)) OR (total_amount IS NOT NULL AND NOT (regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NOT NULL) AND NOT coalesce((total_amount IS NOT NULL AND regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NULL AND try_cast(total_amount AS DECIMAL(38, 2)) IS NOT NULL), false))) AS bad_type,
           ((unit_price IS NOT NULL AND regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(10, 2)) IS NULL AND try_cast(unit_price AS DECIMAL(38, 2)) IS NOT NULL) OR (total_amount IS NOT NULL AND regexp_full_match(total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(total_amount AS DECIMAL(10, 2)) IS NULL AND try_cast(total_amount AS DECIMAL(38, 2)) IS NOT NULL)) AS overflow
    FROM lines l LEFT JOIN repeated r ON r.r_day = l.extract_date AND r.r_key = l.order_id
)
SELECT order_id, extract_date,
       CASE WHEN not_null THEN 'null_required' WHEN repeated_key THEN 'repeated_key' WHEN too_long THEN 'too_long'
            WHEN bad_type THEN 'bad_type' WHEN overflow THEN 'overflow' END AS reason
FROM flagged
WHERE not_null OR repeated_key OR too_long OR bad_type OR overflow
