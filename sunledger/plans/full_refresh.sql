-- Row count of every product built by the full refresh, in build order.
SELECT 'stage_readings' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    )
    SELECT * FROM staged
)
UNION ALL
SELECT 'readings_fact' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    )
    SELECT * FROM staged
)
UNION ALL
SELECT 'rollup_30min' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    b AS (
        SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS k,
               count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
               max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
        FROM staged GROUP BY 1, 2
    )
    SELECT meter_id, k AS period_start_at,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
           CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
           CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(n AS BIGINT) AS record_count,
           CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
           CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
    FROM b
    WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'rollup_hourly' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    b AS (
        SELECT meter_id, date_trunc('hour', CAST(recorded_date AS DATE) + CAST(recorded_time AS TIME)) AS k,
               count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
               max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
        FROM staged GROUP BY 1, 2
    )
    SELECT meter_id, k AS period_start_at,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
           CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
           CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(n AS BIGINT) AS record_count,
           CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
           CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
    FROM b
    WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'rollup_daily' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    b AS (
        SELECT meter_id, CAST(recorded_date AS DATE) AS k,
               count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
               max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
        FROM staged GROUP BY 1, 2
    )
    SELECT meter_id, k AS recorded_date,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
           CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
           CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(n AS BIGINT) AS record_count,
           CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
           CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
    FROM b
    WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'rollup_weekly' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    b AS (
        SELECT meter_id, CAST(date_trunc('week', recorded_date) AS DATE) AS k,
               count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
               max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
        FROM staged GROUP BY 1, 2
    )
    SELECT meter_id, k AS week_start_date,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
           CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
           CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(n AS BIGINT) AS record_count,
           CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
           CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
    FROM b
    WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'rollup_monthly' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    b AS (
        SELECT meter_id, CAST(date_trunc('month', recorded_date) AS DATE) AS k,
               count(*) AS n, sum(demand_mw) AS sd, sum(solar_mw) AS ss, sum(solar_ratio_pct) AS sr,
               max(demand_mw) AS maxd, min(demand_mw) AS mind, max(solar_mw) AS maxs, min(solar_mw) AS mins
        FROM staged GROUP BY 1, 2
    )
    SELECT meter_id, k AS month_start_date,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, maxd AS max_demand_mw, mind AS min_demand_mw,
           CAST(ss AS DOUBLE) / n AS avg_solar_mw, maxs AS max_solar_mw, mins AS min_solar_mw,
           CAST(sr AS DOUBLE) / n AS avg_solar_ratio_pct,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(n AS BIGINT) AS record_count,
           CAST(sum(sd) OVER w * 5 AS DOUBLE) / 60 AS cumulative_demand_energy_mwh,
           CAST(sum(ss) OVER w * 5 AS DOUBLE) / 60 AS cumulative_solar_energy_mwh
    FROM b
    WINDOW w AS (PARTITION BY meter_id, year(k) ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'date_dimension' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    d AS (SELECT DISTINCT CAST(recorded_date AS DATE) AS date_key FROM staged)
    SELECT date_key,
           CAST(year(date_key) AS INTEGER) AS year,
           CAST(quarter(date_key) AS INTEGER) AS quarter,
           CAST(month(date_key) AS INTEGER) AS month,
           strftime(date_key, '%b') AS month_name,
           CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
           CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
           strftime(date_key, '%a') AS day_name,
           dayofweek(date_key) IN (0, 6) AS is_weekend,
           CASE WHEN month(date_key) BETWEEN 3 AND 5 THEN '春'
                WHEN month(date_key) BETWEEN 6 AND 8 THEN '夏'
                WHEN month(date_key) BETWEEN 9 AND 11 THEN '秋'
                ELSE '冬' END AS season
    FROM d
)
UNION ALL
SELECT 'time_of_day_dimension' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    h AS (SELECT DISTINCT CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour_of_day FROM staged)
    SELECT hour_of_day,
           CASE WHEN hour_of_day BETWEEN 5 AND 6 THEN '早朝'
                WHEN hour_of_day BETWEEN 7 AND 9 THEN '朝'
                WHEN hour_of_day BETWEEN 10 AND 12 THEN '昼'
                WHEN hour_of_day BETWEEN 13 AND 15 THEN '午後'
                WHEN hour_of_day BETWEEN 16 AND 18 THEN '夕方'
                ELSE '夜' END AS time_slot_label,
           hour_of_day BETWEEN 9 AND 20 AS is_peak_hour,
           hour_of_day BETWEEN 6 AND 18 AS is_solar_hour
    FROM h
)
UNION ALL
SELECT 'daily_profile' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    hourly AS (
        SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
               CAST(sum(demand_mw) AS DOUBLE) / count(*) AS avg_d,
               CAST(sum(solar_mw) AS DOUBLE) / count(*) AS avg_s,
               CAST(sum(solar_ratio_pct) AS DOUBLE) / count(*) AS avg_r
        FROM staged GROUP BY 1, 2, 3
    )
    SELECT meter_id, day AS recorded_date, hour AS hour_of_day,
           CASE WHEN month(day) BETWEEN 3 AND 5 THEN '春' WHEN month(day) BETWEEN 6 AND 8 THEN '夏'
                WHEN month(day) BETWEEN 9 AND 11 THEN '秋' ELSE '冬' END AS season,
           dayofweek(day) IN (0, 6) AS is_weekend,
           CASE WHEN hour BETWEEN 5 AND 6 THEN '早朝' WHEN hour BETWEEN 7 AND 9 THEN '朝'
                WHEN hour BETWEEN 10 AND 12 THEN '昼' WHEN hour BETWEEN 13 AND 15 THEN '午後'
                WHEN hour BETWEEN 16 AND 18 THEN '夕方' ELSE '夜' END AS time_slot_label,
           hour BETWEEN 9 AND 20 AS is_peak_hour,
           avg_d AS avg_demand_mw, avg_s AS avg_solar_mw, avg_r AS avg_solar_ratio_pct
    FROM hourly
)
UNION ALL
SELECT 'peak_periods' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    hourly AS (
        SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
               CAST(sum(demand_mw) AS DOUBLE) / count(*) AS avg_d,
               CAST(sum(solar_mw) AS DOUBLE) / count(*) AS avg_s,
               CAST(sum(solar_ratio_pct) AS DOUBLE) / count(*) AS avg_r
        FROM staged GROUP BY 1, 2, 3
    ),
    ranked AS (
        SELECT *,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_d DESC, hour) AS rd,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_s DESC, hour) AS rs,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_d ASC, hour) AS rl
        FROM hourly
    ),
    peaks AS (
        SELECT meter_id, day,
               max(CASE WHEN rd = 1 THEN hour END) AS peak_demand_hour,
               max(CASE WHEN rd = 1 THEN avg_d END) AS peak_demand_mw,
               max(CASE WHEN rs = 1 THEN hour END) AS peak_solar_hour,
               max(CASE WHEN rs = 1 THEN avg_s END) AS peak_solar_mw,
               max(CASE WHEN rl = 1 THEN hour END) AS min_demand_hour,
               max(CASE WHEN rl = 1 THEN avg_d END) AS min_demand_mw
        FROM ranked GROUP BY 1, 2
    )
    SELECT meter_id, day AS recorded_date, peak_demand_hour, peak_demand_mw, peak_solar_hour, peak_solar_mw,
           min_demand_hour, min_demand_mw
    FROM peaks
)
UNION ALL
SELECT 'demand_supply_balance' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH staged AS (
        SELECT meter_id, area_code,
               CAST(strptime(date, '%Y/%m/%d') AS TIMESTAMP) AS recorded_date,
               time AS recorded_time, demand AS demand_mw, solar AS solar_mw,
               solar_ratio AS solar_ratio_pct, ingested_at
        FROM power_readings
        WHERE date IS NOT NULL AND time IS NOT NULL AND demand IS NOT NULL
          AND solar IS NOT NULL AND solar_ratio IS NOT NULL
    ),
    hourly AS (
        SELECT meter_id, CAST(recorded_date AS DATE) AS day, CAST(substr(recorded_time, 1, 2) AS INTEGER) AS hour,
               CAST(sum(demand_mw) AS DOUBLE) / count(*) AS avg_d,
               CAST(sum(solar_mw) AS DOUBLE) / count(*) AS avg_s,
               CAST(sum(solar_ratio_pct) AS DOUBLE) / count(*) AS avg_r
        FROM staged GROUP BY 1, 2, 3
    ),
    ranked AS (
        SELECT *,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_d DESC, hour) AS rd,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_s DESC, hour) AS rs,
               row_number() OVER (PARTITION BY meter_id, day ORDER BY avg_d ASC, hour) AS rl
        FROM hourly
    ),
    peaks AS (
        SELECT meter_id, day,
               max(CASE WHEN rd = 1 THEN hour END) AS peak_demand_hour,
               max(CASE WHEN rd = 1 THEN avg_d END) AS peak_demand_mw,
               max(CASE WHEN rs = 1 THEN hour END) AS peak_solar_hour,
               max(CASE WHEN rs = 1 THEN avg_s END) AS peak_solar_mw,
               max(CASE WHEN rl = 1 THEN hour END) AS min_demand_hour,
               max(CASE WHEN rl = 1 THEN avg_d END) AS min_demand_mw
        FROM ranked GROUP BY 1, 2
    ),
    daily AS (
        SELECT meter_id, CAST(recorded_date AS DATE) AS day, count(*) AS n,
               CAST(sum(demand_mw) AS HUGEINT) AS sd, CAST(sum(solar_mw) AS HUGEINT) AS ss, max(demand_mw) AS maxd
        FROM staged GROUP BY 1, 2
    )
    SELECT d.meter_id, d.day AS recorded_date,
           CASE WHEN month(d.day) BETWEEN 3 AND 5 THEN '春' WHEN month(d.day) BETWEEN 6 AND 8 THEN '夏'
                WHEN month(d.day) BETWEEN 9 AND 11 THEN '秋' ELSE '冬' END AS season,
           dayofweek(d.day) IN (0, 6) AS is_weekend,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, CAST(ss AS DOUBLE) / n AS avg_solar_mw,
           CAST(sd * 5 AS DOUBLE) / 60 AS demand_energy_mwh, CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CASE WHEN sd > 0 THEN sign(ss) * ((20000 * abs(ss) + sd) // (2 * sd)) / 100.0 ELSE 0.0 END AS solar_coverage_pct,
           CAST(sd * 5 AS DOUBLE) / 60 - CAST(ss * 5 AS DOUBLE) / 60 AS energy_gap_mwh,
           p.peak_demand_hour, p.peak_solar_hour,
           CAST(abs(p.peak_demand_hour - p.peak_solar_hour) AS INTEGER) AS peak_gap_hours
    FROM daily d JOIN peaks p ON d.meter_id = p.meter_id AND d.day = p.day
)
UNION ALL
SELECT 'solar_year_over_year' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    m AS (
        SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS ms, sum(n) AS n, sum(sd) AS sd, sum(ss) AS ss, count(*) AS days
        FROM daily GROUP BY 1, 2
    ),
    l AS (SELECT *, lag(ss) OVER (PARTITION BY meter_id, month(ms) ORDER BY ms) AS prev_s FROM m)
    SELECT meter_id, ms AS month_start_date, CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
           CAST(sd AS DOUBLE) / n AS avg_demand_mw, CAST(ss AS DOUBLE) / n AS avg_solar_mw,
           CAST(ss * 5 AS DOUBLE) / 60 AS solar_energy_mwh,
           CAST(prev_s * 5 AS DOUBLE) / 60 AS prev_year_solar_energy_mwh,
           CASE WHEN prev_s > 0 THEN sign(ss - prev_s) * ((20000 * abs(ss - prev_s) + prev_s) // (2 * prev_s)) / 100.0 END AS yoy_solar_change_pct,
           CAST(n AS DOUBLE) / days AS avg_daily_record_count
    FROM l
)
UNION ALL
SELECT 'demand_supply_kpi' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'executive_summary' AS product, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
