-- Per meter and year: demand energy totalled at each rollup grain (weeks by the year of their Monday).
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
hh AS (SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS k, sum(demand_mw) AS sd FROM staged GROUP BY 1, 2),
hr AS (SELECT meter_id, date_trunc('hour', CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS k, sum(demand_mw) AS sd FROM staged GROUP BY 1, 2),
dy AS (SELECT meter_id, CAST(recorded_date AS DATE) AS k, sum(demand_mw) AS sd, count(*) AS n FROM staged GROUP BY 1, 2),
mo AS (SELECT meter_id, date_trunc('month', recorded_date) AS k, sum(demand_mw) AS sd FROM staged GROUP BY 1, 2),
wk AS (SELECT meter_id, date_trunc('week', recorded_date) AS k, sum(demand_mw) AS sd FROM staged GROUP BY 1, 2),
u AS (
    SELECT meter_id, year(k) AS y, 'h' AS g, CAST(sd * 5 AS DOUBLE) / 60 AS e, 0 AS n FROM hh
    UNION ALL SELECT meter_id, year(k), 'r', CAST(sd * 5 AS DOUBLE) / 60, 0 FROM hr
    UNION ALL SELECT meter_id, year(k), 'd', CAST(sd * 5 AS DOUBLE) / 60, n FROM dy
    UNION ALL SELECT meter_id, year(k), 'm', CAST(sd * 5 AS DOUBLE) / 60, 0 FROM mo
    UNION ALL SELECT meter_id, year(k), 'w', CAST(sd * 5 AS DOUBLE) / 60, 0 FROM wk
),
t AS (
    SELECT meter_id, CAST(y AS INTEGER) AS year,
           coalesce(sum(e) FILTER (WHERE g = 'h'), 0) AS e30, coalesce(sum(e) FILTER (WHERE g = 'r'), 0) AS eh,
           coalesce(sum(e) FILTER (WHERE g = 'd'), 0) AS ed, coalesce(sum(e) FILTER (WHERE g = 'm'), 0) AS em,
           coalesce(sum(e) FILTER (WHERE g = 'w'), 0) AS ew, CAST(sum(n) AS BIGINT) AS nd
    FROM u GROUP BY 1, 2
)
SELECT meter_id, year, e30 AS energy_30min, eh AS energy_hourly, ed AS energy_daily, em AS energy_monthly,
       ew AS energy_weekly, nd AS records_daily,
       abs(e30 - eh) <= greatest(abs(e30), abs(eh)) * 1e-9 AND abs(e30 - ed) <= greatest(abs(e30), abs(ed)) * 1e-9
       AND abs(e30 - em) <= greatest(abs(e30), abs(em)) * 1e-9 AS grains_agree
FROM t
