-- Meters ranked (dense) by rounded solar coverage within each area and year.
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
    SELECT area_code, CAST(year(recorded_date) AS INTEGER) AS y, meter_id,
           CAST(sum(demand_mw) AS HUGEINT) AS sd, CAST(sum(solar_mw) AS HUGEINT) AS ss
    FROM staged GROUP BY 1, 2, 3
),
c AS (SELECT *, CASE WHEN sd > 0 THEN sign(ss) * ((20000 * abs(ss) + sd) // (2 * sd)) / 100.0 ELSE 0.0 END AS cov FROM g)
SELECT area_code, y AS year, meter_id, CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
       CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh, cov AS solar_coverage_pct,
       CAST(dense_rank() OVER (PARTITION BY area_code, y ORDER BY cov DESC) AS INTEGER) AS coverage_rank
FROM c
