-- Per meter and year: energy, readings, days, highest reading, peak day, coverage, cost and CO2.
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
prices AS (
    SELECT r.fiscal_year, CAST(CAST(r.electricity_rate_yen_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u, CAST(CAST(f.co2_factor_t_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u
    FROM electricity_rates r JOIN emission_factors f ON r.fiscal_year = f.fiscal_year
    WHERE r.rate_category = 'industrial' AND f.provider = 'gridmain'
),
k AS (
    SELECT d.*, sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS cost, sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS grid,
           row_number() OVER (PARTITION BY meter_id, year(day) ORDER BY sd DESC, day) AS rn
    FROM daily d LEFT JOIN prices p ON year(d.day) = p.fiscal_year
)
SELECT meter_id, CAST(year(day) AS INTEGER) AS year,
       CAST(sum(sd) * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(sum(ss) * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CAST(sum(n) AS BIGINT) AS record_count, CAST(count(*) AS BIGINT) AS days_reported,
       max(maxd) AS max_demand_mw, max(CASE WHEN rn = 1 THEN day END) AS peak_energy_date,
       CASE WHEN sum(sd) > 0 THEN sign(sum(ss)) * ((20000 * abs(sum(ss)) + sum(sd)) // (2 * sum(sd))) / 100.0 ELSE 0.0 END AS solar_coverage_pct,
       CAST(sum(round(cost * 100)) AS DOUBLE) / 100 AS estimated_demand_cost_yen,
       CAST(sum(round(grid * 10000)) AS DOUBLE) / 10000 AS grid_co2_emission_t
FROM k GROUP BY 1, 2
