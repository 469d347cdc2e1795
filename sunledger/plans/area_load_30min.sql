-- Per area and half hour: sums over meters of each meter's mean demand and solar, meters, energy.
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
)
SELECT area_code, p AS period_start_at,
       sum(CAST(sd AS DOUBLE) / n) AS total_demand_mw, sum(CAST(ss AS DOUBLE) / n) AS total_solar_mw,
       CAST(count(*) AS BIGINT) AS meters_reporting,
       CAST(sum(sd) * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(sum(ss) * 5 AS DOUBLE) / 60 AS solar_energy_mwh
FROM pm GROUP BY 1, 2
