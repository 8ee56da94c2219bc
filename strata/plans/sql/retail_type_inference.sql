-- The type each retail extract column would be inferred as, after dropping
-- missing-value tokens: long, double, boolean or string.
WITH cells AS (
    SELECT 'retail_customer_extract' AS table_name, column_name, v FROM retail_customer_extract, LATERAL (VALUES ('customer_id', customer_id), ('first_name', first_name), ('last_name', last_name), ('gender', gender), ('date_of_birth', date_of_birth), ('registration_date', registration_date), ('customer_type', customer_type), ('status', status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
    UNION ALL
    SELECT 'retail_contact_extract' AS table_name, column_name, v FROM retail_contact_extract, LATERAL (VALUES ('contact_id', contact_id), ('customer_id', customer_id), ('email', email), ('phone', phone), ('contact_type', contact_type), ('is_verified', is_verified), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
    UNION ALL
    SELECT 'retail_address_extract' AS table_name, column_name, v FROM retail_address_extract, LATERAL (VALUES ('address_id', address_id), ('customer_id', customer_id), ('contact_id', contact_id), ('address_type', address_type), ('address_line1', address_line1), ('address_line2', address_line2), ('city', city), ('state', state), ('country', country), ('postal_code', postal_code), ('is_default', is_default), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
    UNION ALL
    SELECT 'retail_product_extract' AS table_name, column_name, v FROM retail_product_extract, LATERAL (VALUES ('product_id', product_id), ('name', name), ('category', category), ('brand', brand), ('unit_price', unit_price), ('available_quantity', available_quantity), ('status', status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
    UNION ALL
    SELECT 'retail_order_extract' AS table_name, column_name, v FROM retail_order_extract, LATERAL (VALUES ('order_id', order_id), ('product_id', product_id), ('customer_id', customer_id), ('order_date', order_date), ('quantity', quantity), ('unit_price', unit_price), ('total_amount', total_amount), ('payment_method', payment_method), ('order_status', order_status), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
    UNION ALL
    SELECT 'retail_payment_extract' AS table_name, column_name, v FROM retail_payment_extract, LATERAL (VALUES ('transaction_id', transaction_id), ('order_id', order_id), ('customer_id', customer_id), ('transaction_date', transaction_date), ('amount', amount), ('payment_method', payment_method), ('transaction_type', transaction_type), ('transaction_status', transaction_status), ('payment_gateway', payment_gateway), ('gateway_reference_id', gateway_reference_id), ('currency', currency), ('source_system', source_system), ('dq_flag', dq_flag)) AS cells(column_name, v)
),
kept AS (SELECT table_name, column_name, CASE WHEN v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE v END AS v FROM cells),
tallied AS (
    SELECT table_name, column_name,
           count(v) AS n,
           count(v) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL)) AS not_long,
           count(v) FILTER (WHERE NOT regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS not_double,
           count(v) FILTER (WHERE v NOT IN ('true', 'false')) AS not_bool
    FROM kept GROUP BY table_name, column_name
)
SELECT table_name, column_name,
       CASE WHEN n = 0 THEN 'string' WHEN not_long = 0 THEN 'long' WHEN not_double = 0 THEN 'double'
            WHEN not_bool = 0 THEN 'boolean' ELSE 'string' END AS inferred_type
FROM tallied
