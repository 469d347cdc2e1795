-- Daily cost, saving, grid CO2 and avoided CO2 per meter, from the year's industrial tariff and
-- gridmain factor; each rounded half away from zero on the exact product.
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
    SELECT r.fiscal_year, r.electricity_rate_yen_per_kwh AS rate, f.co2_factor_t_per_kwh AS factor,
           CAST(CAST(r.electricity_rate_yen_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u, CAST(CAST(f.co2_factor_t_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u
    FROM electricity_rates r JOIN emission_factors f ON r.fiscal_year = f.fiscal_year
    WHERE r.rate_category = 'industrial' AND f.provider = 'gridmain'
)
SELECT meter_id, day AS recorded_date,
       CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CAST(sd * 5 AS DOUBLE) / 60 - CAST(ss * 5 AS DOUBLE) / 60 AS energy_gap_mwh,
       rate AS electricity_rate_yen_per_kwh, factor AS co2_factor_t_per_kwh,
       sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS estimated_demand_cost_yen,
       sign(ss * rate_u) * ((2 * abs(ss * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS solar_cost_saving_yen,
       sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS grid_co2_emission_t,
       sign(ss * factor_u) * ((2 * abs(ss * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS solar_co2_avoided_t
FROM daily JOIN prices ON year(day) = prices.fiscal_year
