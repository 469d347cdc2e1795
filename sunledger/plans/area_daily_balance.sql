-- Per area and day: energy, readings, reporting meters, coverage and gap.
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
    SELECT area_code, CAST(recorded_date AS DATE) AS d, CAST(sum(demand_mw) AS HUGEINT) AS sd,
           CAST(sum(solar_mw) AS HUGEINT) AS ss, count(*) AS n, count(DISTINCT meter_id) AS m
    FROM staged GROUP BY 1, 2
)
SELECT area_code, d AS recorded_date, CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
       CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh, CAST(n AS BIGINT) AS record_count,
       CAST(m AS BIGINT) AS meters_reporting, CASE WHEN sd > 0 THEN sign(ss) * ((20000 * abs(ss) + sd) // (2 * sd)) / 100.0 ELSE 0.0 END AS solar_coverage_pct,
       CAST(sd * 5 AS DOUBLE) / 60 - CAST(ss * 5 AS DOUBLE) / 60 AS energy_gap_mwh
FROM g
