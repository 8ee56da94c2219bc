-- Staged charges per patient: billed, paid and pending amounts, latest charge date.
WITH t AS (
    WITH lines AS (
        SELECT
            extract_date,
            nullif(transaction_id, '') AS transaction_id,
            nullif(patient_id, '') AS patient_id,
            nullif(transaction_date, '') AS transaction_date_t,
            nullif(service_type, '') AS service_type,
            nullif(amount, '') AS amount,
            nullif(payment_method, '') AS payment_method,
            nullif(status, '') AS status
        FROM hospital_charge_file
    ),
    dated AS (
        SELECT
            *,
            CASE
                WHEN regexp_full_match(transaction_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  OR regexp_full_match(transaction_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(transaction_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
                THEN strftime(try_cast(
                    regexp_extract(transaction_date_t, '([0-9]{4})$', 1) || '-' ||
                    lpad(regexp_extract(transaction_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(transaction_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
                WHEN regexp_full_match(transaction_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(transaction_date_t AS DATE), '%Y-%m-%d')
            END AS transaction_date
        FROM lines
    ),
    days AS (
        SELECT extract_date
        FROM dated
        GROUP BY extract_date
        HAVING count(*) FILTER (WHERE transaction_id IS NULL) = 0
           AND count(transaction_id) = count(DISTINCT transaction_id)
    ),
    applied AS (
        SELECT d.*, row_number() OVER (PARTITION BY transaction_id ORDER BY d.extract_date DESC) AS newest
        FROM dated d JOIN days USING (extract_date)
    )
    SELECT transaction_id, patient_id, transaction_date, service_type, amount, payment_method, status,
           CAST(extract_date AS TIMESTAMP) AS load_ts
    FROM applied
    WHERE newest = 1
),
c AS (
    SELECT patient_id, lower(trim(status)) AS s, transaction_date,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(amount AS DECIMAL(18, 2)) END AS a
    FROM t WHERE patient_id IS NOT NULL
)
SELECT patient_id, CAST(count(*) AS BIGINT) AS charges,
       CAST(coalesce(sum(a), 0) AS DECIMAL(20, 2)) AS billed,
       CAST(coalesce(sum(a) FILTER (WHERE s = 'paid'), 0) AS DECIMAL(20, 2)) AS paid,
       CAST(coalesce(sum(a) FILTER (WHERE s = 'pending'), 0) AS DECIMAL(20, 2)) AS pending,
       max(transaction_date) AS last_charge_date
FROM c GROUP BY patient_id
