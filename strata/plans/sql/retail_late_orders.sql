-- Per order file: lines with a readable order date, those older than seven days
-- before the file day, and the oldest order date.
WITH dated AS (
    SELECT extract_date,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM retail_order_extract
)
SELECT extract_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(CASE WHEN ts < CAST(extract_date - INTERVAL 7 DAY AS TIMESTAMP) THEN 1 END) AS BIGINT) AS late_lines,
       min(ts) AS oldest_order_date
FROM dated
WHERE ts IS NOT NULL
GROUP BY extract_date
