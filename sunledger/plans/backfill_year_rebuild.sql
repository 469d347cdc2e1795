-- Rows of the daily rollup in the rebuilt year (2025), with running totals from 1 January.
SELECT * FROM (
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
b AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS k,
           count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
           max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
    FROM staged GROUP BY 1, 2
)
SELECT meter_id, k AS recorded_date,
       CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
       CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
       CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
       CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
       CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CAST(n AS BIGINT) AS record_count,
       CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
       CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
FROM b
WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE year(recorded_date) = 2025
