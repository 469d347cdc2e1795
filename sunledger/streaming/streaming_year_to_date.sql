-- Year-to-date energy per meter and day.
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
    SELECT meter_id, CAST(recorded_date AS DATE) AS k, sum(demand_mw) AS sd, sum(solar_mw) AS ss
    FROM staged GROUP BY 1, 2
)
SELECT meter_id, k AS recorded_date,
       CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
       CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
FROM b
WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
