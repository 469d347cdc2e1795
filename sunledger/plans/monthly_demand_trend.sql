-- Per meter: least-squares line of monthly demand energy over the month index.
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
m AS (
    SELECT meter_id, CAST(year(date_trunc('month', day)) * 12 + month(date_trunc('month', day)) - 1 - 24240 AS DOUBLE) AS x,
           CAST(sum(sd) * 5 AS DOUBLE) / 60 AS y
    FROM daily GROUP BY meter_id, date_trunc('month', day)
)
SELECT meter_id, CAST(count(*) AS BIGINT) AS months, avg(y) AS mean_energy_mwh,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_mwh_per_month,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept_mwh
FROM m GROUP BY 1
