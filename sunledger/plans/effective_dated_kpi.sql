-- Daily KPIs with the tariff and factor valid on the day (latest valid_from wins).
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
r AS (
    SELECT d.meter_id, d.day, arg_max(x.electricity_rate_yen_per_kwh, x.valid_from) AS rate
    FROM daily d JOIN electricity_rates x ON x.rate_category = 'industrial' AND d.day BETWEEN x.valid_from AND x.valid_to
    GROUP BY 1, 2
),
f AS (
    SELECT d.meter_id, d.day, arg_max(x.co2_factor_t_per_kwh, x.valid_from) AS factor
    FROM daily d JOIN emission_factors x ON x.provider = 'gridmain' AND d.day BETWEEN x.valid_from AND x.valid_to
    GROUP BY 1, 2
),
p AS (
    SELECT d.*, r.rate, f.factor, CAST(CAST(r.rate AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u, CAST(CAST(f.factor AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u
    FROM daily d JOIN r USING (meter_id, day) JOIN f USING (meter_id, day)
)
SELECT meter_id, day AS recorded_date,
       CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
       CAST(sd * 5 AS DOUBLE) / 60 - CAST(ss * 5 AS DOUBLE) / 60 AS energy_gap_mwh,
       rate AS electricity_rate_yen_per_kwh, factor AS co2_factor_t_per_kwh,
       sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS estimated_demand_cost_yen,
       sign(ss * rate_u) * ((2 * abs(ss * rate_u * 5000000) + 600000000000) // 1200000000000) / 100.0 AS solar_cost_saving_yen,
       sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS grid_co2_emission_t,
       sign(ss * factor_u) * ((2 * abs(ss * factor_u * 500000000) + 600000000000) // 1200000000000) / 10000.0 AS solar_co2_avoided_t
FROM p
