-- Per area, year and factor: demand covered by that many times the solar output of the same half hour.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
half AS (
    SELECT area_code, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS p,
           greatest(sum(demand_mw), 0) AS d, greatest(sum(solar_mw), 0) AS s
    FROM staged GROUP BY 1, 2
),
t AS (
    SELECT area_code, CAST(year(p) AS INTEGER) AS year, f AS solar_factor,
           sum(d) AS d, sum(least(d, s * f)) AS used, sum(s * f) - sum(least(d, s * f)) AS surplus
    FROM half, (SELECT unnest([1, 2, 3, 5, 10]) AS f) GROUP BY 1, 2, 3
)
SELECT area_code, year, solar_factor, CAST(d * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
       CAST(used * 5 AS DOUBLE) / 60 AS used_solar_energy_mwh, CAST(surplus * 5 AS DOUBLE) / 60 AS surplus_solar_energy_mwh,
       CASE WHEN d > 0 THEN CAST((used * 20000 + d) // (d * 2) AS DOUBLE) / 100 ELSE 0 END AS solar_coverage_pct
FROM t
