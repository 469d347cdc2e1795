-- Runs of 5-minute slots without a reading on each meter's days of service, over midnight too.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
service AS (
    SELECT meter_id, greatest(min(commissioned_on), DATE '2020-07-01') AS a,
           max(least(coalesce(decommissioned_on, DATE '2026-06-30'), DATE '2026-06-30')) AS b
    FROM meters WHERE commissioned_on IS NOT NULL GROUP BY 1
),
slots AS (
    SELECT meter_id, unnest(generate_series(CAST(a AS TIMESTAMP), b + INTERVAL 1435 MINUTE, INTERVAL 5 MINUTE)) AS t
    FROM service WHERE a <= b
),
missing AS (
    SELECT meter_id, t, row_number() OVER (PARTITION BY meter_id ORDER BY t) AS i
    FROM slots ANTI JOIN (SELECT DISTINCT meter_id, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME) AS t FROM staged) USING (meter_id, t)
)
SELECT meter_id, min(t) AS starts_at, max(t) + INTERVAL 5 MINUTE AS ends_at, count(*) AS missing_slots
FROM missing GROUP BY meter_id, t - INTERVAL 5 MINUTE * i
