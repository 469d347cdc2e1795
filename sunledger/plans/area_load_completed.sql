-- Per area and half hour: the load, and what it would be with silent meters at their typical day.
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
    SELECT meter_id, area_code, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS p,
           CAST(sum(demand_mw) AS DOUBLE) / count(*) AS d, CAST(sum(solar_mw) AS DOUBLE) / count(*) AS s
    FROM staged GROUP BY 1, 2, 3
),
load AS (SELECT area_code, p, sum(d) AS d, sum(s) AS s, count(*) AS n FROM half GROUP BY 1, 2),
hourly AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
           CAST(sum(demand_mw) AS DOUBLE) / count(*) AS d, CAST(sum(solar_mw) AS DOUBLE) / count(*) AS s
    FROM staged GROUP BY 1, 2, 3
),
typical AS (
    SELECT meter_id, CASE WHEN month(day) BETWEEN 3 AND 5 THEN 1 WHEN month(day) BETWEEN 6 AND 8 THEN 2
            WHEN month(day) BETWEEN 9 AND 11 THEN 3 ELSE 4 END AS season,
           dayofweek(day) IN (0, 6) AS weekend, hour, avg(d) AS d, avg(s) AS s
    FROM hourly GROUP BY 1, 2, 3, 4
),
silent AS (
    SELECT load.area_code, load.p, m.meter_id
    FROM load JOIN meters m ON m.area_code = load.area_code AND CAST(load.p AS DATE) >= m.commissioned_on
     AND (m.decommissioned_on IS NULL OR CAST(load.p AS DATE) <= m.decommissioned_on)
    WHERE NOT EXISTS (SELECT 1 FROM half h WHERE h.meter_id = m.meter_id AND h.p = load.p)
),
estimates AS (
    SELECT silent.area_code, silent.p, count(t.meter_id) AS estimated, count(*) - count(t.meter_id) AS unknown,
           coalesce(sum(t.d), 0) AS d, coalesce(sum(t.s), 0) AS s
    FROM silent LEFT JOIN typical t ON t.meter_id = silent.meter_id AND t.hour = hour(silent.p)
     AND t.weekend = (dayofweek(silent.p) IN (0, 6))
     AND t.season = CASE WHEN month(silent.p) BETWEEN 3 AND 5 THEN 1 WHEN month(silent.p) BETWEEN 6 AND 8 THEN 2
            WHEN month(silent.p) BETWEEN 9 AND 11 THEN 3 ELSE 4 END
    GROUP BY 1, 2
)
SELECT area_code, p AS period_start_at, load.d AS total_demand_mw, load.s AS total_solar_mw, load.n AS meters_reporting,
       coalesce(estimated, 0) AS meters_estimated, coalesce(unknown, 0) AS meters_unknown,
       load.d + coalesce(e.d, 0) AS completed_demand_mw, load.s + coalesce(e.s, 0) AS completed_solar_mw
FROM load LEFT JOIN estimates e USING (area_code, p)
