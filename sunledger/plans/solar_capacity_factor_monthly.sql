-- Per meter with positive installed capacity and month: capacity factor of solar output.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
g AS (
    SELECT meter_id, CAST(date_trunc('month', recorded_date) AS DATE) AS ms, count(*) AS n, sum(solar_mw) AS ss
    FROM staged GROUP BY 1, 2
)
SELECT g.meter_id, ms AS month_start_date, m.solar_capacity,
       CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh, CAST(n * 5 AS DOUBLE) / 60 AS covered_hours,
       CAST(ss * 100 AS DOUBLE) / (m.solar_capacity * n) AS capacity_factor_pct
FROM g JOIN meters m ON g.meter_id = m.meter_id AND m.solar_capacity > 0
