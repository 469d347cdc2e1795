-- Per area and day: mean, peak and their ratio over half-hourly sums of each meter's mean demand.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
pm AS (
    SELECT area_code, meter_id, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS p, count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss
    FROM staged GROUP BY 1, 2, 3
),
load AS (
    SELECT area_code, p, sum(CAST(sd AS DOUBLE) / n) AS total FROM pm GROUP BY 1, 2
),
days AS (
    SELECT area_code, CAST(p AS DATE) AS recorded_date, count(*) AS half_hours, avg(total) AS mean, max(total) AS peak,
           first(p ORDER BY round(total, 6) DESC, p) AS peak_period_start_at
    FROM load GROUP BY 1, 2
)
SELECT area_code, recorded_date, half_hours, mean AS avg_demand_mw, peak AS peak_demand_mw, peak_period_start_at,
       CASE WHEN peak > 0 THEN mean / peak END AS load_factor
FROM days
