-- Per meter and reading month: rows, rows arriving more than two days after their day ended,
-- and the largest delay after the slot's end, in hours.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
)
SELECT meter_id, CAST(date_trunc('month', recorded_date) AS DATE) AS month_start_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) > (epoch(CAST(recorded_date AS DATE)) + 3 * 86400) * 1000000) AS BIGINT) AS late_rows,
       max(epoch_us(ingested_at) - (epoch(CAST(recorded_date AS DATE)) + CAST(substr(recorded_time, 1, 2) AS INTEGER) * 3600
           + CAST(substr(recorded_time, 4, 2) AS INTEGER) * 60 + CAST(substr(recorded_time, 7, 2) AS INTEGER) + 300) * 1000000) / 3.6e9 AS max_delay_hours
FROM staged GROUP BY 1, 2
