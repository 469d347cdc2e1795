-- Per meter and month: mean daily demand energy on weekdays against weekends.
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
g AS (
    SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS ms,
           sum(CASE WHEN dayofweek(day) NOT IN (0, 6) THEN sd END) AS wd_sum,
           count(*) FILTER (WHERE dayofweek(day) NOT IN (0, 6)) AS wd_days,
           sum(CASE WHEN dayofweek(day) IN (0, 6) THEN sd END) AS we_sum,
           count(*) FILTER (WHERE dayofweek(day) IN (0, 6)) AS we_days
    FROM daily GROUP BY 1, 2
)
SELECT meter_id, ms AS month_start_date,
       CASE WHEN wd_days > 0 THEN CAST(wd_sum * 5 AS DOUBLE) / (wd_days * 60) END AS weekday_avg_energy_mwh,
       CASE WHEN we_days > 0 THEN CAST(we_sum * 5 AS DOUBLE) / (we_days * 60) END AS weekend_avg_energy_mwh,
       CAST(wd_days AS BIGINT) AS weekday_days, CAST(we_days AS BIGINT) AS weekend_days,
       CASE WHEN wd_days > 0 AND we_days > 0 AND wd_sum <> 0
            THEN (CAST(we_sum AS DOUBLE) * wd_days) / (CAST(wd_sum AS DOUBLE) * we_days) END AS weekend_ratio
FROM g
