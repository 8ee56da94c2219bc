-- Order lines back at PLACED after an earlier file showed a further status;
-- previous_status is the latest such earlier day's status (smallest on ties).
WITH lines AS (
    SELECT order_id, extract_date,
           upper(trim(order_status)) AS s
    FROM retail_order_extract
    WHERE order_id IS NOT NULL
),
per_day AS (
    SELECT order_id, extract_date,
           bool_or(s = 'PLACED') AS placed,
           min(CASE WHEN s <> 'PLACED' THEN s END) AS advanced
    FROM lines
    GROUP BY order_id, extract_date
),
prior AS (
    SELECT p.order_id, p.extract_date, p.placed,
           (SELECT q.advanced FROM per_day q
            WHERE q.order_id = p.order_id AND q.extract_date < p.extract_date AND q.advanced IS NOT NULL
            ORDER BY q.extract_date DESC LIMIT 1) AS previous_status
    FROM per_day p
)
SELECT order_id, extract_date, previous_status
FROM prior
WHERE placed AND previous_status IS NOT NULL
