-- Staged readings above five times the median demand of the same meter and day.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
m AS (SELECT *, median(demand_mw) OVER (PARTITION BY meter_id, recorded_date) AS day_median_demand FROM staged)
SELECT meter_id, recorded_date, recorded_time, demand_mw, CAST(day_median_demand AS DOUBLE) AS day_median_demand
FROM m WHERE demand_mw > 5 * day_median_demand
