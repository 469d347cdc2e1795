-- Typical day per meter: unweighted means of daily hourly means by season, weekend flag and hour.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
hourly AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
           CAST(sum(demand_mw) AS DOUBLE) / count(*) AS avg_d,
           CAST(sum(solar_mw) AS DOUBLE) / count(*) AS avg_s
    FROM staged GROUP BY 1, 2, 3
)
SELECT meter_id,
       CASE WHEN month(day) BETWEEN 3 AND 5 THEN '春' WHEN month(day) BETWEEN 6 AND 8 THEN '夏'
            WHEN month(day) BETWEEN 9 AND 11 THEN '秋' ELSE '冬' END AS season,
       dayofweek(day) IN (0, 6) AS is_weekend, hour AS hour_of_day,
       avg(avg_d) AS avg_demand_mw, avg(avg_s) AS avg_solar_mw, CAST(count(*) AS BIGINT) AS days
FROM hourly GROUP BY 1, 2, 3, 4
