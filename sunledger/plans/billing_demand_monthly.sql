-- Per meter and month: highest half-hourly mean demand of the month and of the last twelve, without faulty spikes.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
judged AS (
    SELECT meter_id, recorded_date, recorded_time, demand_mw,
           median(demand_mw) OVER (PARTITION BY meter_id, recorded_date) AS typical,
           row_number() OVER (PARTITION BY meter_id, recorded_date, recorded_time ORDER BY ingested_at DESC NULLS LAST, demand_mw DESC) AS turn
    FROM staged
),
half AS (
    SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS p,
           CAST(sum(demand_mw) AS DOUBLE) / count(*) AS d
    FROM judged WHERE turn = 1 AND demand_mw <= 5 * typical GROUP BY 1, 2
),
months AS (SELECT DISTINCT meter_id, CAST(date_trunc('month', p) AS DATE) AS m FROM half)
SELECT months.meter_id, m AS month_start_date, max(d) FILTER (WHERE p >= m) AS month_peak_mw,
       max(d) AS billing_demand_mw, arg_max(p, (d, -epoch(p))) AS set_at
FROM months JOIN half ON half.meter_id = months.meter_id AND p >= m - INTERVAL 11 MONTH AND p < m + INTERVAL 1 MONTH
GROUP BY 1, 2
