-- Staged (meter, date, time) keys occurring more than once.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
)
SELECT meter_id, recorded_date, recorded_time, CAST(count(*) AS BIGINT) AS row_count
FROM staged GROUP BY 1, 2, 3 HAVING count(*) > 1
