-- Every 5-minute slot missing from a meter's reported day.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
days AS (SELECT DISTINCT meter_id, CAST(recorded_date AS DATE) AS d FROM staged),
present AS (SELECT DISTINCT meter_id, CAST(recorded_date AS DATE) AS d, recorded_time FROM staged),
grid AS (SELECT days.meter_id, days.d, printf('%02d:%02d:00', (g.t) * 5 // 60, (g.t) * 5 % 60) AS slot_time, g.t FROM days, range(0, 288) g(t)),
missing AS (
    SELECT grid.* FROM grid
    LEFT JOIN present p ON p.meter_id = grid.meter_id AND p.d = grid.d AND p.recorded_time = grid.slot_time
    WHERE p.meter_id IS NULL
)
SELECT meter_id, d AS recorded_date, slot_time AS missing_time FROM missing
