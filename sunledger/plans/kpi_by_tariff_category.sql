-- Daily KPIs priced with each meter's own (trimmed, lower-cased) catalogue tariff category.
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
cats AS (SELECT meter_id, lower(trim(tariff_category)) AS tariff_category FROM meters),
f AS (SELECT fiscal_year, co2_factor_t_per_kwh AS factor, CAST(CAST(co2_factor_t_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u
      FROM emission_factors WHERE provider = 'gridmain'),
r AS (SELECT fiscal_year, rate_category, electricity_rate_yen_per_kwh AS rate, CAST(CAST(electricity_rate_yen_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u
      FROM electricity_rates)
SELECT d.meter_id, d.day AS recorded_date, c.tariff_category,
       r.rate AS electricity_rate_yen_per_kwh, f.factor AS co2_factor_t_per_kwh,
       sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS estimated_demand_cost_yen,
       sign(ss * rate_u) * ((2 * abs(ss * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS solar_cost_saving_yen,
       sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS grid_co2_emission_t,
       sign(ss * factor_u) * ((2 * abs(ss * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS solar_co2_avoided_t
FROM daily d
JOIN cats c ON d.meter_id = c.meter_id
JOIN r ON r.fiscal_year = year(d.day) AND r.rate_category = c.tariff_category
JOIN f ON f.fiscal_year = year(d.day)
