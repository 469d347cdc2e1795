-- Per area and month: energy, coverage, days, meters, and cost / CO2 from the year's lookups.
WITH staged AS (
    SELECT meter_id, area_code,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
           solar_ratio AS solar_ratio_pct, ingested_at
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
g AS (
    SELECT area_code, CAST(date_trunc('month', recorded_date) AS DATE) AS ms,
           CAST(sum(demand_mw) AS HUGEINT) AS sd, CAST(sum(solar_mw) AS HUGEINT) AS ss,
           count(DISTINCT CAST(recorded_date AS DATE)) AS days, count(DISTINCT meter_id) AS m
    FROM staged GROUP BY 1, 2
),
r AS (SELECT fiscal_year, CAST(CAST(electricity_rate_yen_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u FROM electricity_rates WHERE rate_category = 'industrial'),
f AS (SELECT fiscal_year, CAST(CAST(co2_factor_t_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u FROM emission_factors WHERE provider = 'gridmain')
SELECT area_code, ms AS month_start_date,
       CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CASE WHEN sd > 0 THEN sign(ss) * ((20000 * abs(ss) + sd) // (2 * sd)) / 100.0 ELSE 0.0 END AS solar_coverage_pct,
       CAST(days AS BIGINT) AS operating_days, CAST(m AS BIGINT) AS meters_reporting,
       sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS estimated_demand_cost_yen,
       sign(ss * rate_u) * ((2 * abs(ss * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS solar_cost_saving_yen,
       sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS grid_co2_emission_t,
       sign(ss * factor_u) * ((2 * abs(ss * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS solar_co2_avoided_t
FROM g LEFT JOIN r ON year(ms) = r.fiscal_year LEFT JOIN f ON year(ms) = f.fiscal_year
