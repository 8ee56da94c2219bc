-- The streamed charge history equals the batch history (closed form).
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
),
per_key AS (
    SELECT transaction_id, patient_id, transaction_date, service_type, amount, payment_method, status,
           CAST(extract_date AS TIMESTAMP) AS load_ts,
           CAST(extract_date AS TIMESTAMP) + INTERVAL 2 HOUR AS snap,
           lag(status) OVER w AS prev_status,
           lag(payment_method) OVER w AS prev_method,
           lag(amount) OVER w AS prev_amount,
           row_number() OVER w AS seq
    FROM applied
    WINDOW w AS (PARTITION BY transaction_id ORDER BY extract_date)
),
versions AS (
    SELECT *
    FROM per_key
    WHERE seq = 1
       OR status IS DISTINCT FROM prev_status
       OR payment_method IS DISTINCT FROM prev_method
       OR amount IS DISTINCT FROM prev_amount
)
SELECT transaction_id, patient_id, transaction_date, service_type, amount, payment_method, status, load_ts,
       md5(transaction_id || '|' || strftime(snap, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       snap AS updated_at,
       snap AS valid_from,
       lead(snap) OVER (PARTITION BY transaction_id ORDER BY snap) AS valid_to
FROM versions
