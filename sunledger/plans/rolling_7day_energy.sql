-- Per meter-day: energy over the trailing seven calendar days.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
daily AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day, count(*) AS n,
           CAST(sum(demand_mw) AS HUGEINT) AS sd, CAST(sum(solar_mw) AS HUGEINT) AS ss, max(demand_mw) AS maxd
    FROM staged GROUP BY 1, 2
)
SELECT a.meter_id, a.day AS recorded_date,
       CAST(sum(b.sd) * 5 AS DOUBLE) / 60 AS demand_energy_7d_mwh,
       CAST(sum(b.ss) * 5 AS DOUBLE) / 60 AS solar_energy_7d_mwh,
       CAST(count(*) AS BIGINT) AS days_present
FROM daily a JOIN daily b ON a.meter_id = b.meter_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2
