-- Per meter and month: energies against the calendar month just before (null if absent).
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
),
m AS (SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS ms, sum(sd) AS sd, sum(ss) AS ss FROM daily GROUP BY 1, 2)
SELECT a.meter_id, a.ms AS month_start_date,
       CAST(a.sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(a.ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CAST(b.sd * 5 AS DOUBLE) / 60 AS prev_demand_energy_mwh, CAST(b.ss * 5 AS DOUBLE) / 60 AS prev_solar_energy_mwh,
       CASE WHEN b.sd > 0 THEN sign(a.sd - b.sd) * ((20000 * abs(a.sd - b.sd) + b.sd) // (2 * b.sd)) / 100.0 END AS demand_change_pct,
       CASE WHEN b.ss > 0 THEN sign(a.ss - b.ss) * ((20000 * abs(a.ss - b.ss) + b.ss) // (2 * b.ss)) / 100.0 END AS solar_change_pct
FROM m a LEFT JOIN m b ON a.meter_id = b.meter_id AND b.ms = a.ms - INTERVAL 1 MONTH
