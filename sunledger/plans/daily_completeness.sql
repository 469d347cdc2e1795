-- Per meter-day: readings, distinct slots, repeats, missing slots and completeness.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
g AS (SELECT meter_id, CAST(recorded_date AS DATE) AS d, count(*) AS n, count(DISTINCT recorded_time) AS k FROM staged GROUP BY 1, 2)
SELECT meter_id, d AS recorded_date, CAST(n AS BIGINT) AS record_count, CAST(k AS BIGINT) AS distinct_slots,
       CAST(n - k AS BIGINT) AS repeated_rows, CAST(288 - k AS BIGINT) AS missing_slots,
       ((20000 * k + 288) // 576) / 100.0 AS completeness_pct
FROM g
