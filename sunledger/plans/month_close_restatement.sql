-- The latest arrival of each reading before the month's close, and the latest of all.
WITH staged AS (
  SELECT meter_id, CAST(strptime(date, '%Y/%m/%d') AS DATE) AS day, time AS t, demand AS d, solar AS s, solar_ratio AS r, ingested_at,
         date_trunc('month', strptime(date, '%Y/%m/%d')) AS month
  FROM power_readings
  WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL AND solar IS NOT NULL AND solar_ratio IS NOT NULL
), now AS (
  SELECT * FROM staged
  QUALIFY row_number() OVER (PARTITION BY meter_id, day, t ORDER BY ingested_at DESC, d DESC, s DESC, r DESC) = 1
), closed AS (
  SELECT * FROM staged
  WHERE CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) < month + INTERVAL 1 MONTH + INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY meter_id, day, t ORDER BY ingested_at DESC, d DESC, s DESC, r DESC) = 1
), sums AS (
  SELECT n.meter_id, n.month,
         coalesce(sum(c.d), 0) AS cd, sum(n.d) AS nd, coalesce(sum(c.s), 0) AS cs, sum(n.s) AS ns,
         count(*) FILTER (WHERE c.t IS NULL) AS added,
         count(*) FILTER (WHERE c.t IS NOT NULL AND (c.d <> n.d OR c.s <> n.s)) AS corrected
  FROM now n LEFT JOIN closed c USING (meter_id, day, t)
  GROUP BY n.meter_id, n.month
)
SELECT meter_id, CAST(month AS DATE) AS month_start_date,
       CAST(cd AS DOUBLE) * 5 / 60 AS closed_demand_energy_mwh, CAST(nd AS DOUBLE) * 5 / 60 AS current_demand_energy_mwh,
       CAST(cs AS DOUBLE) * 5 / 60 AS closed_solar_energy_mwh, CAST(ns AS DOUBLE) * 5 / 60 AS current_solar_energy_mwh,
       added AS added_readings, corrected AS corrected_readings,
       CASE WHEN cd > 0 THEN sign(nd - cd) * ((20000 * abs(nd - cd) + cd) // (2 * cd)) / 100.0 END AS demand_change_pct
FROM sums
