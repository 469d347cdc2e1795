-- Staged rows with positive demand whose ratio differs from floor(solar * 100 / demand).
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
e AS (SELECT *, CAST(floor((solar_mw * 100) / demand_mw) AS BIGINT) AS expected_ratio_pct FROM staged WHERE demand_mw > 0)
SELECT meter_id, recorded_date, recorded_time, demand_mw, solar_mw, solar_ratio_pct, expected_ratio_pct
FROM e WHERE solar_ratio_pct <> expected_ratio_pct
