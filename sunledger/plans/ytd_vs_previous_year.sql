-- Per meter-day: year-to-date demand energy against the previous year up to the same month and day.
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
y AS (
    SELECT *, sum(sd) OVER (PARTITION BY meter_id, year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
    FROM daily
),
p AS (
    SELECT a.meter_id, a.day, sum(b.sd) AS prev
    FROM daily a JOIN daily b ON a.meter_id = b.meter_id AND year(b.day) = year(a.day) - 1
         AND b.day <= CAST(a.day - INTERVAL 1 YEAR AS DATE)
    GROUP BY 1, 2
)
SELECT y.meter_id, y.day AS recorded_date, CAST(y.ytd * 5 AS DOUBLE) / 60 AS ytd_demand_energy_mwh,
       CAST(p.prev * 5 AS DOUBLE) / 60 AS prev_ytd_demand_energy_mwh,
       CASE WHEN p.prev > 0 THEN sign(y.ytd - p.prev) * ((20000 * abs(y.ytd - p.prev) + p.prev) // (2 * p.prev)) / 100.0 END AS ytd_change_pct
FROM y LEFT JOIN p ON y.meter_id = p.meter_id AND y.day = p.day
