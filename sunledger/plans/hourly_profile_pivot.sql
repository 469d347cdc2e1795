-- One row per meter-day with the 24 hourly mean demands as columns.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
hourly AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
           CAST(sum(demand_mw) AS DOUBLE) / count(*) AS avg_d,
           CAST(sum(solar_mw) AS DOUBLE) / count(*) AS avg_s
    FROM staged GROUP BY 1, 2, 3
)
SELECT meter_id, day AS recorded_date,
       max(CASE WHEN hour = 0 THEN avg_d END) AS h00,
       max(CASE WHEN hour = 1 THEN avg_d END) AS h01,
       max(CASE WHEN hour = 2 THEN avg_d END) AS h02,
       max(CASE WHEN hour = 3 THEN avg_d END) AS h03,
       max(CASE WHEN hour = 4 THEN avg_d END) AS h04,
       max(CASE WHEN hour = 5 THEN avg_d END) AS h05,
       max(CASE WHEN hour = 6 THEN avg_d END) AS h06,
       max(CASE WHEN hour = 7 THEN avg_d END) AS h07,
       max(CASE WHEN hour = 8 THEN avg_d END) AS h08,
       max(CASE WHEN hour = 9 THEN avg_d END) AS h09,
       max(CASE WHEN hour = 10 THEN avg_d END) AS h10,
       max(CASE WHEN hour = 11 THEN avg_d END) AS h11,
       max(CASE WHEN hour = 12 THEN avg_d END) AS h12,
       max(CASE WHEN hour = 13 THEN avg_d END) AS h13,
       max(CASE WHEN hour = 14 THEN avg_d END) AS h14,
       max(CASE WHEN hour = 15 THEN avg_d END) AS h15,
       max(CASE WHEN hour = 16 THEN avg_d END) AS h16,
       max(CASE WHEN hour = 17 THEN avg_d END) AS h17,
       max(CASE WHEN hour = 18 THEN avg_d END) AS h18,
       max(CASE WHEN hour = 19 THEN avg_d END) AS h19,
       max(CASE WHEN hour = 20 THEN avg_d END) AS h20,
       max(CASE WHEN hour = 21 THEN avg_d END) AS h21,
       max(CASE WHEN hour = 22 THEN avg_d END) AS h22,
       max(CASE WHEN hour = 23 THEN avg_d END) AS h23
FROM hourly GROUP BY 1, 2
