-- Monthly report per meter: means of daily means, energy totals, mean rounded coverage,
-- mean gap, growth against the previous observed year, days, and sums of rounded KPIs.
WITH staged AS (
    SELECT meter_id,
           CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
           time AS recorded_time, demand AS demand_mw, solar AS solar_mw, solar_ratio AS solar_ratio_pct
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
      AND solar IS NOT NULL AND solar_ratio IS NOT NULL
),
daily AS (
    SELECT meter_id, CAST(recorded_date AS DATE) AS day, count(*) AS n,
           CAST(sum(demand_mw) AS HUGEINT) AS sd, CAST(sum(solar_mw) AS HUGEINT) AS ss
    FROM staged GROUP BY 1, 2
),
prices AS (
    SELECT r.fiscal_year,
           CAST(CAST(r.electricity_rate_yen_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS rate_u,
           CAST(CAST(f.co2_factor_t_per_kwh AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS factor_u
    FROM electricity_rates r JOIN emission_factors f ON r.fiscal_year = f.fiscal_year
    WHERE r.rate_category = 'industrial' AND f.provider = 'gridmain'
),
priced AS (
    SELECT d.*,
           CASE WHEN sd > 0 THEN sign(ss) * ((20000 * abs(ss) + sd) // (2 * sd)) ELSE 0 END AS cov_u,
           sign(sd * rate_u) * ((2 * abs(sd * rate_u * 5000000) + 600000000000) // 1200000000000) AS cost_u,
           sign(ss * rate_u) * ((2 * abs(ss * rate_u * 5000000) + 600000000000) // 1200000000000) AS saving_u,
           sign((sd - ss) * factor_u) * ((2 * abs((sd - ss) * factor_u * 500000000) + 600000000000) // 1200000000000) AS grid_u,
           sign(ss * factor_u) * ((2 * abs(ss * factor_u * 500000000) + 600000000000) // 1200000000000) AS avoided_u
    FROM daily d LEFT JOIN prices p ON year(d.day) = p.fiscal_year
),
monthly AS (
    SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS m,
           avg(CAST(sd AS DOUBLE) / n) AS avg_demand_mw, avg(CAST(ss AS DOUBLE) / n) AS avg_solar_mw,
           sum(sd) AS sd, sum(ss) AS ss, sum(cov_u) AS cov_u, count(*) AS days,
           sum(cost_u) AS cost_u, sum(saving_u) AS saving_u, sum(grid_u) AS grid_u, sum(avoided_u) AS avoided_u
    FROM priced GROUP BY 1, 2
),
lagged AS (
    SELECT *, lag(ss) OVER (PARTITION BY meter_id, month(m) ORDER BY m) AS prev_s FROM monthly
)
SELECT meter_id, m AS month_start_date, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       avg_demand_mw, avg_solar_mw,
       CAST(sd * 5 AS DOUBLE) / 60 AS total_demand_energy_mwh,
       CAST(ss * 5 AS DOUBLE) / 60 AS total_solar_energy_mwh,
       CAST(cov_u AS DOUBLE) / (days * 100) AS avg_solar_coverage_pct,
       CAST((sd - ss) * 5 AS DOUBLE) / (days * 60) AS avg_energy_gap_mwh,
       CASE WHEN prev_s > 0 THEN sign(ss - prev_s) * ((20000 * abs(ss - prev_s) + prev_s) // (2 * prev_s)) / 100.0 END AS yoy_solar_change_pct,
       CAST(days AS BIGINT) AS operating_days,
       CAST(cost_u AS DOUBLE) / 100 AS total_estimated_demand_cost_yen,
       CAST(saving_u AS DOUBLE) / 100 AS total_solar_cost_saving_yen,
       CAST(grid_u AS DOUBLE) / 10000 AS total_grid_co2_emission_t,
       CAST(avoided_u AS DOUBLE) / 10000 AS total_solar_co2_avoided_t
FROM lagged
