-- Null count per raw readings column; every row counts.
WITH c AS (
SELECT 'meter_id' AS "column", CAST(count(*) FILTER (WHERE meter_id IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'area_code' AS "column", CAST(count(*) FILTER (WHERE area_code IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'date' AS "column", CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'time' AS "column", CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'demand' AS "column", CAST(count(*) FILTER (WHERE demand IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'solar' AS "column", CAST(count(*) FILTER (WHERE solar IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'solar_ratio' AS "column", CAST(count(*) FILTER (WHERE solar_ratio IS NULL) AS BIGINT) AS null_count FROM power_readings
UNION ALL SELECT 'ingested_at' AS "column", CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS null_count FROM power_readings
)
SELECT "column", null_count, null_count = 0 AS passed FROM c
