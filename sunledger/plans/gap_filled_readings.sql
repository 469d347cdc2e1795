-- Complete 288-slot days per meter from the latest readings; missing slots interpolated
-- linearly within the day (half away from zero), edges copy the nearest observed value.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
latest AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day,
           CAST(substr(recorded_time, 1, 2) AS INTEGER) * 12 + CAST(substr(recorded_time, 4, 2) AS INTEGER) // 5 AS slot,
           arg_max(demand_mw, (ingested_at, demand_mw, solar_mw, solar_ratio_pct, area_code)) AS d,
           arg_max(solar_mw, (ingested_at, demand_mw, solar_mw, solar_ratio_pct, area_code)) AS s
    FROM staged GROUP BY meter_id, recorded_date, recorded_time
),
grid AS (
    SELECT l.meter_id, l.day, g.t
    FROM (SELECT DISTINCT meter_id, day FROM latest) l, range(0, 288) g(t)
),
j AS (
    SELECT g.meter_id, g.day, g.t, o.d, o.s,
           (SELECT max(slot) FROM latest a WHERE a.meter_id = g.meter_id AND a.day = g.day AND a.slot <= g.t) AS ta,
           (SELECT min(slot) FROM latest b WHERE b.meter_id = g.meter_id AND b.day = g.day AND b.slot >= g.t) AS tb
    FROM grid g LEFT JOIN latest o ON o.meter_id = g.meter_id AND o.day = g.day AND o.slot = g.t
),
v AS (
    SELECT j.*, a.d AS da, a.s AS sa, b.d AS db, b.s AS sb
    FROM j LEFT JOIN latest a ON a.meter_id = j.meter_id AND a.day = j.day AND a.slot = j.ta
           LEFT JOIN latest b ON b.meter_id = j.meter_id AND b.day = j.day AND b.slot = j.tb
)
SELECT meter_id, day AS recorded_date, printf('%02d:%02d:00', (t) * 5 // 60, (t) * 5 % 60) AS slot_time,
       CAST(CASE WHEN d IS NOT NULL THEN d
                 WHEN ta IS NULL THEN db WHEN tb IS NULL THEN da
                 ELSE sign(da * (tb - ta) + (db - da) * (t - ta)) * ((2 * abs(da * (tb - ta) + (db - da) * (t - ta)) + (tb - ta)) // (2 * (tb - ta))) END AS BIGINT) AS demand_mw,
       CAST(CASE WHEN s IS NOT NULL THEN s
                 WHEN ta IS NULL THEN sb WHEN tb IS NULL THEN sa
                 ELSE sign(sa * (tb - ta) + (sb - sa) * (t - ta)) * ((2 * abs(sa * (tb - ta) + (sb - sa) * (t - ta)) + (tb - ta)) // (2 * (tb - ta))) END AS BIGINT) AS solar_mw,
       d IS NULL AS filled
FROM v
