-- The values that counted from each arrival on, and the spans in which they stayed the same.
WITH staged AS (
  SELECT meter_id, CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date, time AS recorded_time,
         demand AS demand_mw, solar AS solar_mw, solar_ratio AS solar_ratio_pct, ingested_at
  FROM power_readings
  WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL AND solar IS NOT NULL AND solar_ratio IS NOT NULL
), counted AS (
  SELECT * FROM staged
  QUALIFY row_number() OVER (PARTITION BY meter_id, recorded_date, recorded_time, ingested_at
                             ORDER BY demand_mw DESC, solar_mw DESC, solar_ratio_pct DESC) = 1
), changes AS (
  SELECT * FROM counted
  QUALIFY row(demand_mw, solar_mw, solar_ratio_pct) IS DISTINCT FROM
          lag(row(demand_mw, solar_mw, solar_ratio_pct)) OVER (PARTITION BY meter_id, recorded_date, recorded_time ORDER BY ingested_at)
)
SELECT meter_id, recorded_date, recorded_time,
       CAST(row_number() OVER w AS INTEGER) AS version,
       demand_mw, solar_mw, solar_ratio_pct, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY meter_id, recorded_date, recorded_time ORDER BY ingested_at)
