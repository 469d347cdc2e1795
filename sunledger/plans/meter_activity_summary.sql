-- Per meter in the catalogue or the readings: registration, reading span, days and coverage.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
s AS (
    SELECT meter_id, min(CAST(recorded_date AS DATE)) AS f, max(CAST(recorded_date AS DATE)) AS l,
           count(DISTINCT CAST(recorded_date AS DATE)) AS days, count(*) AS n
    FROM staged GROUP BY 1
),
ids AS (SELECT meter_id FROM s UNION SELECT meter_id FROM meters)
SELECT ids.meter_id, ids.meter_id IN (SELECT meter_id FROM meters) AS registered,
       s.f AS first_reading_date, s.l AS last_reading_date,
       CAST(coalesce(s.days, 0) AS BIGINT) AS days_reported, CAST(coalesce(s.n, 0) AS BIGINT) AS record_count,
       CASE WHEN s.days IS NOT NULL THEN
            (20000 * s.days + (s.l - s.f + 1)) // (2 * (s.l - s.f + 1)) / 100.0 END AS day_coverage_pct
FROM ids LEFT JOIN s ON ids.meter_id = s.meter_id
