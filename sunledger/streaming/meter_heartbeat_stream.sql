-- Per meter: newest reading time, latest arrival and staged rows seen.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
)
SELECT meter_id, max(CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS last_reading_at,
       max(ingested_at) AS last_ingested_at, CAST(count(*) AS BIGINT) AS rows_seen
FROM staged GROUP BY 1
