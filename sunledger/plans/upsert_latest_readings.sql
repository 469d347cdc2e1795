-- One row per (meter, day, time): the latest arrival wins, then the largest demand, solar, ratio.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
w AS (
    SELECT meter_id, recorded_date, recorded_time,
           max((ingested_at, demand_mw, solar_mw, solar_ratio_pct, area_code)) AS t
    FROM staged GROUP BY 1, 2, 3
)
SELECT meter_id, t[5] AS area_code, recorded_date, recorded_time, t[2] AS demand_mw, t[3] AS solar_mw,
       t[4] AS solar_ratio_pct, t[1] AS ingested_at
FROM w
