-- Per area, month and hour: mean demand, solar and net load; the lowest net hour is flagged.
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
    SELECT area_code, CAST(date_trunc('month', recorded_date) AS DATE) AS ms,
           CAST(substr(recorded_time, 1, 2) AS INTEGER) AS h, count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss
    FROM staged GROUP BY 1, 2, 3
)
SELECT area_code, ms AS month_start_date, h AS hour_of_day,
       CAST(sd AS DOUBLE) / n AS avg_demand_mw, CAST(ss AS DOUBLE) / n AS avg_solar_mw,
       CAST(sd - ss AS DOUBLE) / n AS avg_net_load_mw, CAST(n AS BIGINT) AS rows,
       row_number() OVER (PARTITION BY area_code, ms ORDER BY CAST(sd - ss AS DOUBLE) / n, h) = 1 AS is_min_hour
FROM g
