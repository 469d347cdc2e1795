-- The latest values of each reading, summed per meter-day and priced by the contract in force.
WITH latest AS (
    SELECT meter_id, CAST(strptime(date, '%Y/%m/%d') AS DATE) AS day, demand AS d, solar AS s
    FROM power_readings
    WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, day, time ORDER BY ingested_at DESC, demand DESC, solar DESC, solar_ratio DESC) = 1
),
daily AS (SELECT meter_id, day, sum(d) AS sd, sum(s) AS ss FROM latest GROUP BY 1, 2),
terms AS (
    SELECT meter_id, effective_from,
           lower(regexp_replace(tariff_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS tariff_category,
           lower(regexp_replace(provider, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS provider
    FROM meter_contracts WHERE effective_from IS NOT NULL
),
in_force AS (
    SELECT d.*, t.tariff_category, t.provider
    FROM daily d JOIN terms t ON t.meter_id = d.meter_id AND t.effective_from <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.meter_id, d.day ORDER BY t.effective_from DESC, t.tariff_category DESC, t.provider DESC) = 1
),
priced AS (
    SELECT *,
           (SELECT arg_max(electricity_rate_yen_per_kwh, valid_from) FROM electricity_rates x
            WHERE x.rate_category = i.tariff_category AND i.day BETWEEN x.valid_from AND x.valid_to) AS rate,
           (SELECT arg_max(co2_factor_t_per_kwh, valid_from) FROM emission_factors x
            WHERE x.provider = i.provider AND i.day BETWEEN x.valid_from AND x.valid_to) AS factor
    FROM in_force i
),
units AS (
    SELECT *, sd * CAST(CAST(rate AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS yen,
           (sd - ss) * CAST(CAST(factor AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS co2
    FROM priced WHERE rate IS NOT NULL
)
SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS month_start_date, tariff_category, provider,
       count(*) AS billed_days, CAST(sum(sd) * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
       CAST(sum(sign(yen) * ((2 * abs(yen * 5000000) + 600000000000) // 1200000000000)) AS DOUBLE) / 100 AS estimated_demand_cost_yen,
       CASE WHEN count(co2) = count(*)
            THEN CAST(sum(sign(co2) * ((2 * abs(co2 * 500000000) + 600000000000) // 1200000000000)) AS DOUBLE) / 10000 END AS grid_co2_emission_t
FROM units GROUP BY 1, 2, 3, 4
