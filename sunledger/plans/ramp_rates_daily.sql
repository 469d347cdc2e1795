-- Per meter-day: steepest 5-minute rise and fall of demand and solar between readings exactly
-- 5 minutes apart (across midnight too); a step belongs to the day of its later reading.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
latest AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day,
           CAST(substr(recorded_time, 1, 2) AS INTEGER) * 12 + CAST(substr(recorded_time, 4, 2) AS INTEGER) // 5 AS slot,
           arg_max(demand_mw, (ingested_at, demand_mw, solar_mw, solar_ratio_pct, area_code)) AS d,
           arg_max(solar_mw, (ingested_at, demand_mw, solar_mw, solar_ratio_pct, area_code)) AS s
    FROM staged GROUP BY meter_id, recorded_date, recorded_time
),
e AS (SELECT *, epoch(day) // 300 + slot AS t FROM latest),
steps AS (
    SELECT b.meter_id, b.day, b.d - a.d AS dd, b.s - a.s AS ds
    FROM e a JOIN e b ON a.meter_id = b.meter_id AND b.t = a.t + 1
)
SELECT meter_id, day AS recorded_date, max(dd) AS max_demand_rise, min(dd) AS max_demand_fall,
       max(ds) AS max_solar_rise, min(ds) AS max_solar_fall, CAST(count(*) AS BIGINT) AS steps
FROM steps GROUP BY 1, 2
