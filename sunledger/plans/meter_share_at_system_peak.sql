-- Each meter's mean demand and share of the system load in the day's peak half hour.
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
    SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS p, count(*) AS n, sum(demand_mw) AS sd
    FROM staged GROUP BY 1, 2
),
sys AS (
    SELECT p, sum(CAST(sd AS DOUBLE) / n) AS system_d, count(*) AS meters, sum(sd) AS sd
    FROM pm GROUP BY 1
),
ranked AS (
    SELECT *, CAST(p AS DATE) AS d,
           row_number() OVER (PARTITION BY CAST(p AS DATE) ORDER BY system_d DESC, p) AS rn,
           sum(sd) OVER (PARTITION BY CAST(p AS DATE)) AS day_sd
    FROM sys
)
SELECT r.d AS recorded_date, pm.meter_id, r.p AS peak_period_start_at,
       CAST(pm.sd AS DOUBLE) / pm.n AS meter_demand_mw,
       CASE WHEN r.system_d <> 0 THEN CAST(pm.sd AS DOUBLE) / pm.n / r.system_d * 100 END AS share_pct
FROM ranked r JOIN pm ON pm.p = r.p
WHERE r.rn = 1
