-- Per meter and year, the five days with the highest single reading (earlier day first on ties).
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
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id, year(day) ORDER BY maxd DESC, day) AS rk FROM daily)
SELECT meter_id, CAST(year(day) AS INTEGER) AS year, CAST(rk AS INTEGER) AS rank, day AS recorded_date,
       maxd AS max_demand_mw, CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh
FROM r WHERE rk <= 5
