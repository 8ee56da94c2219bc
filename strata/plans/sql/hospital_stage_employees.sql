-- Final hospital employees stage in closed form, for DuckDB over the daily file
-- table. Text is kept, empty strings become NULL, date columns are read day
-- first (d-M-yyyy, d/M/yyyy, d.M.yyyy or yyyy-MM-dd, real dates only) and
-- rewritten as yyyy-MM-dd. A day is applied when its file has no NULL and no
-- repeated key; each key holds the row of its latest applied day, stamped with
-- that day's midnight (UTC).
WITH lines AS (
    SELECT
        extract_date,
        nullif(employee_id, '') AS employee_id,
        nullif(first_name, '') AS first_name,
        nullif(last_name, '') AS last_name,
        nullif(role, '') AS role,
        nullif(department, '') AS department,
        nullif(hire_date, '') AS hire_date_t,
        nullif(salary, '') AS salary,
        nullif(phone, '') AS phone,
        nullif(email, '') AS email,
        nullif(shift, '') AS shift
    FROM hospital_employee_file
),
dated AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(hire_date_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(hire_date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR regexp_full_match(hire_date_t, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
            THEN strftime(try_cast(
                regexp_extract(hire_date_t, '([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(hire_date_t, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1), 2, '0') || '-' ||
                lpad(regexp_extract(hire_date_t, '^([0-9]{1,2})', 1), 2, '0') AS DATE), '%Y-%m-%d')
            WHEN regexp_full_match(hire_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN strftime(try_cast(hire_date_t AS DATE), '%Y-%m-%d')
        END AS hire_date
    FROM lines
),
days AS (
    SELECT extract_date
    FROM dated
    GROUP BY extract_date
    HAVING count(*) FILTER (WHERE employee_id IS NULL) = 0
       AND count(employee_id) = count(DISTINCT employee_id)
),
applied AS (
    SELECT d.*, row_number() OVER (PARTITION BY employee_id ORDER BY d.extract_date DESC) AS newest
    FROM dated d JOIN days USING (extract_date)
)
SELECT employee_id, first_name, last_name, role, department, hire_date, salary, phone, email, shift,
       CAST(extract_date AS TIMESTAMP) AS load_ts
FROM applied
WHERE newest = 1
