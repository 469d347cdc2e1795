-- Per meter: midnight of the newest reading date, its age in seconds at the newest arrival
-- (read as UTC wall clock), and pass / warn / error.
WITH a AS (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS as_of FROM power_readings),
m AS (
    SELECT meter_id, CAST(max(CAST(strptime(date, '%Y/%m/%d') AS DATE)) AS TIMESTAMP) AS max_loaded_at
    FROM power_readings WHERE date IS NOT NULL GROUP BY 1
),
s AS (SELECT meter_id, max_loaded_at, CAST(floor(epoch(as_of) - epoch(max_loaded_at)) AS BIGINT) AS age_seconds FROM m, a)
SELECT meter_id, max_loaded_at, age_seconds,
       CASE WHEN age_seconds > 172800 THEN 'error' WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM s
