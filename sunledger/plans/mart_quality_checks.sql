-- Every declared not-null and unique-key check over the products and lookups; one row per check.
WITH rel_stage_readings AS (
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
),
nn_stage_readings AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "area_code" IS NULL) AS "n_area_code",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "recorded_time" IS NULL) AS "n_recorded_time",
           count(*) FILTER (WHERE "demand_mw" IS NULL) AS "n_demand_mw",
           count(*) FILTER (WHERE "solar_mw" IS NULL) AS "n_solar_mw",
           count(*) FILTER (WHERE "solar_ratio_pct" IS NULL) AS "n_solar_ratio_pct",
           count(*) FILTER (WHERE "ingested_at" IS NULL) AS "n_ingested_at"
    FROM rel_stage_readings
),
uq_stage_readings AS (
    SELECT 'stage_readings' AS relation, 'unique' AS "check", 'meter_id,recorded_date,recorded_time' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date", "recorded_time" FROM rel_stage_readings GROUP BY "meter_id", "recorded_date", "recorded_time" HAVING count(*) > 1)
),
all_stage_readings AS (
    SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'area_code' AS columns, CAST("n_area_code" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'recorded_time' AS columns, CAST("n_recorded_time" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'demand_mw' AS columns, CAST("n_demand_mw" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'solar_mw' AS columns, CAST("n_solar_mw" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'solar_ratio_pct' AS columns, CAST("n_solar_ratio_pct" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT 'stage_readings' AS relation, 'not_null' AS "check", 'ingested_at' AS columns, CAST("n_ingested_at" AS BIGINT) AS failures FROM nn_stage_readings
    UNION ALL SELECT * FROM uq_stage_readings
),
rel_readings_fact AS (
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
),
nn_readings_fact AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "area_code" IS NULL) AS "n_area_code",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "recorded_time" IS NULL) AS "n_recorded_time",
           count(*) FILTER (WHERE "demand_mw" IS NULL) AS "n_demand_mw",
           count(*) FILTER (WHERE "solar_mw" IS NULL) AS "n_solar_mw",
           count(*) FILTER (WHERE "solar_ratio_pct" IS NULL) AS "n_solar_ratio_pct",
           count(*) FILTER (WHERE "ingested_at" IS NULL) AS "n_ingested_at"
    FROM rel_readings_fact
),
uq_readings_fact AS (
    SELECT 'readings_fact' AS relation, 'unique' AS "check", 'meter_id,recorded_date,recorded_time' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date", "recorded_time" FROM rel_readings_fact GROUP BY "meter_id", "recorded_date", "recorded_time" HAVING count(*) > 1)
),
all_readings_fact AS (
    SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'area_code' AS columns, CAST("n_area_code" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'recorded_time' AS columns, CAST("n_recorded_time" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'demand_mw' AS columns, CAST("n_demand_mw" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'solar_mw' AS columns, CAST("n_solar_mw" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'solar_ratio_pct' AS columns, CAST("n_solar_ratio_pct" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT 'readings_fact' AS relation, 'not_null' AS "check", 'ingested_at' AS columns, CAST("n_ingested_at" AS BIGINT) AS failures FROM nn_readings_fact
    UNION ALL SELECT * FROM uq_readings_fact
),
rel_rollup_30min AS (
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
),
nn_rollup_30min AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "period_start_at" IS NULL) AS "n_period_start_at",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "max_demand_mw" IS NULL) AS "n_max_demand_mw",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "max_solar_mw" IS NULL) AS "n_max_solar_mw",
           count(*) FILTER (WHERE "min_solar_mw" IS NULL) AS "n_min_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "record_count" IS NULL) AS "n_record_count",
           count(*) FILTER (WHERE "cumulative_demand_energy_mwh" IS NULL) AS "n_cumulative_demand_energy_mwh",
           count(*) FILTER (WHERE "cumulative_solar_energy_mwh" IS NULL) AS "n_cumulative_solar_energy_mwh"
    FROM rel_rollup_30min
),
uq_rollup_30min AS (
    SELECT 'rollup_30min' AS relation, 'unique' AS "check", 'meter_id,period_start_at' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "period_start_at" FROM rel_rollup_30min GROUP BY "meter_id", "period_start_at" HAVING count(*) > 1)
),
all_rollup_30min AS (
    SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'period_start_at' AS columns, CAST("n_period_start_at" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'max_demand_mw' AS columns, CAST("n_max_demand_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'max_solar_mw' AS columns, CAST("n_max_solar_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'min_solar_mw' AS columns, CAST("n_min_solar_mw" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'record_count' AS columns, CAST("n_record_count" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'cumulative_demand_energy_mwh' AS columns, CAST("n_cumulative_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT 'rollup_30min' AS relation, 'not_null' AS "check", 'cumulative_solar_energy_mwh' AS columns, CAST("n_cumulative_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_30min
    UNION ALL SELECT * FROM uq_rollup_30min
),
rel_rollup_hourly AS (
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
),
nn_rollup_hourly AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "period_start_at" IS NULL) AS "n_period_start_at",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "max_demand_mw" IS NULL) AS "n_max_demand_mw",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "max_solar_mw" IS NULL) AS "n_max_solar_mw",
           count(*) FILTER (WHERE "min_solar_mw" IS NULL) AS "n_min_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "record_count" IS NULL) AS "n_record_count",
           count(*) FILTER (WHERE "cumulative_demand_energy_mwh" IS NULL) AS "n_cumulative_demand_energy_mwh",
           count(*) FILTER (WHERE "cumulative_solar_energy_mwh" IS NULL) AS "n_cumulative_solar_energy_mwh"
    FROM rel_rollup_hourly
),
uq_rollup_hourly AS (
    SELECT 'rollup_hourly' AS relation, 'unique' AS "check", 'meter_id,period_start_at' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "period_start_at" FROM rel_rollup_hourly GROUP BY "meter_id", "period_start_at" HAVING count(*) > 1)
),
all_rollup_hourly AS (
    SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'period_start_at' AS columns, CAST("n_period_start_at" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'max_demand_mw' AS columns, CAST("n_max_demand_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'max_solar_mw' AS columns, CAST("n_max_solar_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'min_solar_mw' AS columns, CAST("n_min_solar_mw" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'record_count' AS columns, CAST("n_record_count" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'cumulative_demand_energy_mwh' AS columns, CAST("n_cumulative_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT 'rollup_hourly' AS relation, 'not_null' AS "check", 'cumulative_solar_energy_mwh' AS columns, CAST("n_cumulative_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_hourly
    UNION ALL SELECT * FROM uq_rollup_hourly
),
rel_rollup_daily AS (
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
),
nn_rollup_daily AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "max_demand_mw" IS NULL) AS "n_max_demand_mw",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "max_solar_mw" IS NULL) AS "n_max_solar_mw",
           count(*) FILTER (WHERE "min_solar_mw" IS NULL) AS "n_min_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "record_count" IS NULL) AS "n_record_count",
           count(*) FILTER (WHERE "cumulative_demand_energy_mwh" IS NULL) AS "n_cumulative_demand_energy_mwh",
           count(*) FILTER (WHERE "cumulative_solar_energy_mwh" IS NULL) AS "n_cumulative_solar_energy_mwh"
    FROM rel_rollup_daily
),
uq_rollup_daily AS (
    SELECT 'rollup_daily' AS relation, 'unique' AS "check", 'meter_id,recorded_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date" FROM rel_rollup_daily GROUP BY "meter_id", "recorded_date" HAVING count(*) > 1)
),
all_rollup_daily AS (
    SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'max_demand_mw' AS columns, CAST("n_max_demand_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'max_solar_mw' AS columns, CAST("n_max_solar_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'min_solar_mw' AS columns, CAST("n_min_solar_mw" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'record_count' AS columns, CAST("n_record_count" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'cumulative_demand_energy_mwh' AS columns, CAST("n_cumulative_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT 'rollup_daily' AS relation, 'not_null' AS "check", 'cumulative_solar_energy_mwh' AS columns, CAST("n_cumulative_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_daily
    UNION ALL SELECT * FROM uq_rollup_daily
),
rel_rollup_weekly AS (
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
),
nn_rollup_weekly AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "week_start_date" IS NULL) AS "n_week_start_date",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "max_demand_mw" IS NULL) AS "n_max_demand_mw",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "max_solar_mw" IS NULL) AS "n_max_solar_mw",
           count(*) FILTER (WHERE "min_solar_mw" IS NULL) AS "n_min_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "record_count" IS NULL) AS "n_record_count",
           count(*) FILTER (WHERE "cumulative_demand_energy_mwh" IS NULL) AS "n_cumulative_demand_energy_mwh",
           count(*) FILTER (WHERE "cumulative_solar_energy_mwh" IS NULL) AS "n_cumulative_solar_energy_mwh"
    FROM rel_rollup_weekly
),
uq_rollup_weekly AS (
    SELECT 'rollup_weekly' AS relation, 'unique' AS "check", 'meter_id,week_start_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "week_start_date" FROM rel_rollup_weekly GROUP BY "meter_id", "week_start_date" HAVING count(*) > 1)
),
all_rollup_weekly AS (
    SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'week_start_date' AS columns, CAST("n_week_start_date" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'max_demand_mw' AS columns, CAST("n_max_demand_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'max_solar_mw' AS columns, CAST("n_max_solar_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'min_solar_mw' AS columns, CAST("n_min_solar_mw" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'record_count' AS columns, CAST("n_record_count" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'cumulative_demand_energy_mwh' AS columns, CAST("n_cumulative_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT 'rollup_weekly' AS relation, 'not_null' AS "check", 'cumulative_solar_energy_mwh' AS columns, CAST("n_cumulative_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_weekly
    UNION ALL SELECT * FROM uq_rollup_weekly
),
rel_rollup_monthly AS (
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
),
nn_rollup_monthly AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "month_start_date" IS NULL) AS "n_month_start_date",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "max_demand_mw" IS NULL) AS "n_max_demand_mw",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "max_solar_mw" IS NULL) AS "n_max_solar_mw",
           count(*) FILTER (WHERE "min_solar_mw" IS NULL) AS "n_min_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "record_count" IS NULL) AS "n_record_count",
           count(*) FILTER (WHERE "cumulative_demand_energy_mwh" IS NULL) AS "n_cumulative_demand_energy_mwh",
           count(*) FILTER (WHERE "cumulative_solar_energy_mwh" IS NULL) AS "n_cumulative_solar_energy_mwh"
    FROM rel_rollup_monthly
),
uq_rollup_monthly AS (
    SELECT 'rollup_monthly' AS relation, 'unique' AS "check", 'meter_id,month_start_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "month_start_date" FROM rel_rollup_monthly GROUP BY "meter_id", "month_start_date" HAVING count(*) > 1)
),
all_rollup_monthly AS (
    SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'month_start_date' AS columns, CAST("n_month_start_date" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'max_demand_mw' AS columns, CAST("n_max_demand_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'max_solar_mw' AS columns, CAST("n_max_solar_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'min_solar_mw' AS columns, CAST("n_min_solar_mw" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'record_count' AS columns, CAST("n_record_count" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'cumulative_demand_energy_mwh' AS columns, CAST("n_cumulative_demand_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT 'rollup_monthly' AS relation, 'not_null' AS "check", 'cumulative_solar_energy_mwh' AS columns, CAST("n_cumulative_solar_energy_mwh" AS BIGINT) AS failures FROM nn_rollup_monthly
    UNION ALL SELECT * FROM uq_rollup_monthly
),
rel_date_dimension AS (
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
),
nn_date_dimension AS (
    SELECT count(*) FILTER (WHERE "date_key" IS NULL) AS "n_date_key",
           count(*) FILTER (WHERE "year" IS NULL) AS "n_year",
           count(*) FILTER (WHERE "quarter" IS NULL) AS "n_quarter",
           count(*) FILTER (WHERE "month" IS NULL) AS "n_month",
           count(*) FILTER (WHERE "month_name" IS NULL) AS "n_month_name",
           count(*) FILTER (WHERE "week_of_year" IS NULL) AS "n_week_of_year",
           count(*) FILTER (WHERE "day_of_week" IS NULL) AS "n_day_of_week",
           count(*) FILTER (WHERE "day_name" IS NULL) AS "n_day_name",
           count(*) FILTER (WHERE "is_weekend" IS NULL) AS "n_is_weekend",
           count(*) FILTER (WHERE "season" IS NULL) AS "n_season"
    FROM rel_date_dimension
),
uq_date_dimension AS (
    SELECT 'date_dimension' AS relation, 'unique' AS "check", 'date_key' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "date_key" FROM rel_date_dimension GROUP BY "date_key" HAVING count(*) > 1)
),
all_date_dimension AS (
    SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'date_key' AS columns, CAST("n_date_key" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'year' AS columns, CAST("n_year" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'quarter' AS columns, CAST("n_quarter" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'month' AS columns, CAST("n_month" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'month_name' AS columns, CAST("n_month_name" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'week_of_year' AS columns, CAST("n_week_of_year" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'day_of_week' AS columns, CAST("n_day_of_week" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'day_name' AS columns, CAST("n_day_name" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'is_weekend' AS columns, CAST("n_is_weekend" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT 'date_dimension' AS relation, 'not_null' AS "check", 'season' AS columns, CAST("n_season" AS BIGINT) AS failures FROM nn_date_dimension
    UNION ALL SELECT * FROM uq_date_dimension
),
rel_time_of_day_dimension AS (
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
),
nn_time_of_day_dimension AS (
    SELECT count(*) FILTER (WHERE "hour_of_day" IS NULL) AS "n_hour_of_day",
           count(*) FILTER (WHERE "time_slot_label" IS NULL) AS "n_time_slot_label",
           count(*) FILTER (WHERE "is_peak_hour" IS NULL) AS "n_is_peak_hour",
           count(*) FILTER (WHERE "is_solar_hour" IS NULL) AS "n_is_solar_hour"
    FROM rel_time_of_day_dimension
),
uq_time_of_day_dimension AS (
    SELECT 'time_of_day_dimension' AS relation, 'unique' AS "check", 'hour_of_day' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "hour_of_day" FROM rel_time_of_day_dimension GROUP BY "hour_of_day" HAVING count(*) > 1)
),
all_time_of_day_dimension AS (
    SELECT 'time_of_day_dimension' AS relation, 'not_null' AS "check", 'hour_of_day' AS columns, CAST("n_hour_of_day" AS BIGINT) AS failures FROM nn_time_of_day_dimension
    UNION ALL SELECT 'time_of_day_dimension' AS relation, 'not_null' AS "check", 'time_slot_label' AS columns, CAST("n_time_slot_label" AS BIGINT) AS failures FROM nn_time_of_day_dimension
    UNION ALL SELECT 'time_of_day_dimension' AS relation, 'not_null' AS "check", 'is_peak_hour' AS columns, CAST("n_is_peak_hour" AS BIGINT) AS failures FROM nn_time_of_day_dimension
    UNION ALL SELECT 'time_of_day_dimension' AS relation, 'not_null' AS "check", 'is_solar_hour' AS columns, CAST("n_is_solar_hour" AS BIGINT) AS failures FROM nn_time_of_day_dimension
    UNION ALL SELECT * FROM uq_time_of_day_dimension
),
rel_daily_profile AS (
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
),
nn_daily_profile AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "hour_of_day" IS NULL) AS "n_hour_of_day",
           count(*) FILTER (WHERE "season" IS NULL) AS "n_season",
           count(*) FILTER (WHERE "is_weekend" IS NULL) AS "n_is_weekend",
           count(*) FILTER (WHERE "time_slot_label" IS NULL) AS "n_time_slot_label",
           count(*) FILTER (WHERE "is_peak_hour" IS NULL) AS "n_is_peak_hour",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "avg_solar_ratio_pct" IS NULL) AS "n_avg_solar_ratio_pct"
    FROM rel_daily_profile
),
uq_daily_profile AS (
    SELECT 'daily_profile' AS relation, 'unique' AS "check", 'meter_id,recorded_date,hour_of_day' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date", "hour_of_day" FROM rel_daily_profile GROUP BY "meter_id", "recorded_date", "hour_of_day" HAVING count(*) > 1)
),
all_daily_profile AS (
    SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'hour_of_day' AS columns, CAST("n_hour_of_day" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'season' AS columns, CAST("n_season" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'is_weekend' AS columns, CAST("n_is_weekend" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'time_slot_label' AS columns, CAST("n_time_slot_label" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'is_peak_hour' AS columns, CAST("n_is_peak_hour" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT 'daily_profile' AS relation, 'not_null' AS "check", 'avg_solar_ratio_pct' AS columns, CAST("n_avg_solar_ratio_pct" AS BIGINT) AS failures FROM nn_daily_profile
    UNION ALL SELECT * FROM uq_daily_profile
),
rel_peak_periods AS (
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
),
nn_peak_periods AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "peak_demand_hour" IS NULL) AS "n_peak_demand_hour",
           count(*) FILTER (WHERE "peak_demand_mw" IS NULL) AS "n_peak_demand_mw",
           count(*) FILTER (WHERE "peak_solar_hour" IS NULL) AS "n_peak_solar_hour",
           count(*) FILTER (WHERE "peak_solar_mw" IS NULL) AS "n_peak_solar_mw",
           count(*) FILTER (WHERE "min_demand_hour" IS NULL) AS "n_min_demand_hour",
           count(*) FILTER (WHERE "min_demand_mw" IS NULL) AS "n_min_demand_mw"
    FROM rel_peak_periods
),
uq_peak_periods AS (
    SELECT 'peak_periods' AS relation, 'unique' AS "check", 'meter_id,recorded_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date" FROM rel_peak_periods GROUP BY "meter_id", "recorded_date" HAVING count(*) > 1)
),
all_peak_periods AS (
    SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'peak_demand_hour' AS columns, CAST("n_peak_demand_hour" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'peak_demand_mw' AS columns, CAST("n_peak_demand_mw" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'peak_solar_hour' AS columns, CAST("n_peak_solar_hour" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'peak_solar_mw' AS columns, CAST("n_peak_solar_mw" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'min_demand_hour' AS columns, CAST("n_min_demand_hour" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT 'peak_periods' AS relation, 'not_null' AS "check", 'min_demand_mw' AS columns, CAST("n_min_demand_mw" AS BIGINT) AS failures FROM nn_peak_periods
    UNION ALL SELECT * FROM uq_peak_periods
),
rel_demand_supply_balance AS (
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
),
nn_demand_supply_balance AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "season" IS NULL) AS "n_season",
           count(*) FILTER (WHERE "is_weekend" IS NULL) AS "n_is_weekend",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "solar_coverage_pct" IS NULL) AS "n_solar_coverage_pct",
           count(*) FILTER (WHERE "energy_gap_mwh" IS NULL) AS "n_energy_gap_mwh",
           count(*) FILTER (WHERE "peak_demand_hour" IS NULL) AS "n_peak_demand_hour",
           count(*) FILTER (WHERE "peak_solar_hour" IS NULL) AS "n_peak_solar_hour",
           count(*) FILTER (WHERE "peak_gap_hours" IS NULL) AS "n_peak_gap_hours"
    FROM rel_demand_supply_balance
),
uq_demand_supply_balance AS (
    SELECT 'demand_supply_balance' AS relation, 'unique' AS "check", 'meter_id,recorded_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date" FROM rel_demand_supply_balance GROUP BY "meter_id", "recorded_date" HAVING count(*) > 1)
),
all_demand_supply_balance AS (
    SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'season' AS columns, CAST("n_season" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'is_weekend' AS columns, CAST("n_is_weekend" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'solar_coverage_pct' AS columns, CAST("n_solar_coverage_pct" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'energy_gap_mwh' AS columns, CAST("n_energy_gap_mwh" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'peak_demand_hour' AS columns, CAST("n_peak_demand_hour" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'peak_solar_hour' AS columns, CAST("n_peak_solar_hour" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT 'demand_supply_balance' AS relation, 'not_null' AS "check", 'peak_gap_hours' AS columns, CAST("n_peak_gap_hours" AS BIGINT) AS failures FROM nn_demand_supply_balance
    UNION ALL SELECT * FROM uq_demand_supply_balance
),
rel_solar_year_over_year AS (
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
),
nn_solar_year_over_year AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "month_start_date" IS NULL) AS "n_month_start_date",
           count(*) FILTER (WHERE "year" IS NULL) AS "n_year",
           count(*) FILTER (WHERE "month" IS NULL) AS "n_month",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "avg_daily_record_count" IS NULL) AS "n_avg_daily_record_count"
    FROM rel_solar_year_over_year
),
uq_solar_year_over_year AS (
    SELECT 'solar_year_over_year' AS relation, 'unique' AS "check", 'meter_id,month_start_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "month_start_date" FROM rel_solar_year_over_year GROUP BY "meter_id", "month_start_date" HAVING count(*) > 1)
),
all_solar_year_over_year AS (
    SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'month_start_date' AS columns, CAST("n_month_start_date" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'year' AS columns, CAST("n_year" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'month' AS columns, CAST("n_month" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT 'solar_year_over_year' AS relation, 'not_null' AS "check", 'avg_daily_record_count' AS columns, CAST("n_avg_daily_record_count" AS BIGINT) AS failures FROM nn_solar_year_over_year
    UNION ALL SELECT * FROM uq_solar_year_over_year
),
rel_demand_supply_kpi AS (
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
),
nn_demand_supply_kpi AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "recorded_date" IS NULL) AS "n_recorded_date",
           count(*) FILTER (WHERE "demand_energy_mwh" IS NULL) AS "n_demand_energy_mwh",
           count(*) FILTER (WHERE "solar_energy_mwh" IS NULL) AS "n_solar_energy_mwh",
           count(*) FILTER (WHERE "energy_gap_mwh" IS NULL) AS "n_energy_gap_mwh",
           count(*) FILTER (WHERE "electricity_rate_yen_per_kwh" IS NULL) AS "n_electricity_rate_yen_per_kwh",
           count(*) FILTER (WHERE "co2_factor_t_per_kwh" IS NULL) AS "n_co2_factor_t_per_kwh",
           count(*) FILTER (WHERE "estimated_demand_cost_yen" IS NULL) AS "n_estimated_demand_cost_yen",
           count(*) FILTER (WHERE "solar_cost_saving_yen" IS NULL) AS "n_solar_cost_saving_yen",
           count(*) FILTER (WHERE "grid_co2_emission_t" IS NULL) AS "n_grid_co2_emission_t",
           count(*) FILTER (WHERE "solar_co2_avoided_t" IS NULL) AS "n_solar_co2_avoided_t"
    FROM rel_demand_supply_kpi
),
uq_demand_supply_kpi AS (
    SELECT 'demand_supply_kpi' AS relation, 'unique' AS "check", 'meter_id,recorded_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "recorded_date" FROM rel_demand_supply_kpi GROUP BY "meter_id", "recorded_date" HAVING count(*) > 1)
),
all_demand_supply_kpi AS (
    SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'recorded_date' AS columns, CAST("n_recorded_date" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'demand_energy_mwh' AS columns, CAST("n_demand_energy_mwh" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'solar_energy_mwh' AS columns, CAST("n_solar_energy_mwh" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'energy_gap_mwh' AS columns, CAST("n_energy_gap_mwh" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'electricity_rate_yen_per_kwh' AS columns, CAST("n_electricity_rate_yen_per_kwh" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'co2_factor_t_per_kwh' AS columns, CAST("n_co2_factor_t_per_kwh" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'estimated_demand_cost_yen' AS columns, CAST("n_estimated_demand_cost_yen" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'solar_cost_saving_yen' AS columns, CAST("n_solar_cost_saving_yen" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'grid_co2_emission_t' AS columns, CAST("n_grid_co2_emission_t" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT 'demand_supply_kpi' AS relation, 'not_null' AS "check", 'solar_co2_avoided_t' AS columns, CAST("n_solar_co2_avoided_t" AS BIGINT) AS failures FROM nn_demand_supply_kpi
    UNION ALL SELECT * FROM uq_demand_supply_kpi
),
rel_executive_summary AS (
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
),
nn_executive_summary AS (
    SELECT count(*) FILTER (WHERE "meter_id" IS NULL) AS "n_meter_id",
           count(*) FILTER (WHERE "month_start_date" IS NULL) AS "n_month_start_date",
           count(*) FILTER (WHERE "year" IS NULL) AS "n_year",
           count(*) FILTER (WHERE "month" IS NULL) AS "n_month",
           count(*) FILTER (WHERE "avg_demand_mw" IS NULL) AS "n_avg_demand_mw",
           count(*) FILTER (WHERE "avg_solar_mw" IS NULL) AS "n_avg_solar_mw",
           count(*) FILTER (WHERE "total_demand_energy_mwh" IS NULL) AS "n_total_demand_energy_mwh",
           count(*) FILTER (WHERE "total_solar_energy_mwh" IS NULL) AS "n_total_solar_energy_mwh",
           count(*) FILTER (WHERE "avg_solar_coverage_pct" IS NULL) AS "n_avg_solar_coverage_pct",
           count(*) FILTER (WHERE "avg_energy_gap_mwh" IS NULL) AS "n_avg_energy_gap_mwh",
           count(*) FILTER (WHERE "operating_days" IS NULL) AS "n_operating_days",
           count(*) FILTER (WHERE "total_estimated_demand_cost_yen" IS NULL) AS "n_total_estimated_demand_cost_yen",
           count(*) FILTER (WHERE "total_solar_cost_saving_yen" IS NULL) AS "n_total_solar_cost_saving_yen",
           count(*) FILTER (WHERE "total_grid_co2_emission_t" IS NULL) AS "n_total_grid_co2_emission_t",
           count(*) FILTER (WHERE "total_solar_co2_avoided_t" IS NULL) AS "n_total_solar_co2_avoided_t"
    FROM rel_executive_summary
),
uq_executive_summary AS (
    SELECT 'executive_summary' AS relation, 'unique' AS "check", 'meter_id,month_start_date' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "meter_id", "month_start_date" FROM rel_executive_summary GROUP BY "meter_id", "month_start_date" HAVING count(*) > 1)
),
all_executive_summary AS (
    SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'meter_id' AS columns, CAST("n_meter_id" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'month_start_date' AS columns, CAST("n_month_start_date" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'year' AS columns, CAST("n_year" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'month' AS columns, CAST("n_month" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'avg_demand_mw' AS columns, CAST("n_avg_demand_mw" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'avg_solar_mw' AS columns, CAST("n_avg_solar_mw" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_demand_energy_mwh' AS columns, CAST("n_total_demand_energy_mwh" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_solar_energy_mwh' AS columns, CAST("n_total_solar_energy_mwh" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'avg_solar_coverage_pct' AS columns, CAST("n_avg_solar_coverage_pct" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'avg_energy_gap_mwh' AS columns, CAST("n_avg_energy_gap_mwh" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'operating_days' AS columns, CAST("n_operating_days" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_estimated_demand_cost_yen' AS columns, CAST("n_total_estimated_demand_cost_yen" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_solar_cost_saving_yen' AS columns, CAST("n_total_solar_cost_saving_yen" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_grid_co2_emission_t' AS columns, CAST("n_total_grid_co2_emission_t" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT 'executive_summary' AS relation, 'not_null' AS "check", 'total_solar_co2_avoided_t' AS columns, CAST("n_total_solar_co2_avoided_t" AS BIGINT) AS failures FROM nn_executive_summary
    UNION ALL SELECT * FROM uq_executive_summary
),
rel_load_electricity_rates AS (
    SELECT fiscal_year, rate_category, electricity_rate_yen_per_kwh, valid_from, valid_to FROM electricity_rates
),
nn_load_electricity_rates AS (
    SELECT count(*) FILTER (WHERE "fiscal_year" IS NULL) AS "n_fiscal_year",
           count(*) FILTER (WHERE "rate_category" IS NULL) AS "n_rate_category",
           count(*) FILTER (WHERE "electricity_rate_yen_per_kwh" IS NULL) AS "n_electricity_rate_yen_per_kwh",
           count(*) FILTER (WHERE "valid_from" IS NULL) AS "n_valid_from",
           count(*) FILTER (WHERE "valid_to" IS NULL) AS "n_valid_to"
    FROM rel_load_electricity_rates
),
uq_load_electricity_rates AS (
    SELECT 'load_electricity_rates' AS relation, 'unique' AS "check", 'fiscal_year,rate_category' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "fiscal_year", "rate_category" FROM rel_load_electricity_rates GROUP BY "fiscal_year", "rate_category" HAVING count(*) > 1)
),
all_load_electricity_rates AS (
    SELECT 'load_electricity_rates' AS relation, 'not_null' AS "check", 'fiscal_year' AS columns, CAST("n_fiscal_year" AS BIGINT) AS failures FROM nn_load_electricity_rates
    UNION ALL SELECT 'load_electricity_rates' AS relation, 'not_null' AS "check", 'rate_category' AS columns, CAST("n_rate_category" AS BIGINT) AS failures FROM nn_load_electricity_rates
    UNION ALL SELECT 'load_electricity_rates' AS relation, 'not_null' AS "check", 'electricity_rate_yen_per_kwh' AS columns, CAST("n_electricity_rate_yen_per_kwh" AS BIGINT) AS failures FROM nn_load_electricity_rates
    UNION ALL SELECT 'load_electricity_rates' AS relation, 'not_null' AS "check", 'valid_from' AS columns, CAST("n_valid_from" AS BIGINT) AS failures FROM nn_load_electricity_rates
    UNION ALL SELECT 'load_electricity_rates' AS relation, 'not_null' AS "check", 'valid_to' AS columns, CAST("n_valid_to" AS BIGINT) AS failures FROM nn_load_electricity_rates
    UNION ALL SELECT * FROM uq_load_electricity_rates
),
rel_load_emission_factors AS (
    SELECT fiscal_year, provider, co2_factor_t_per_kwh, valid_from, valid_to FROM emission_factors
),
nn_load_emission_factors AS (
    SELECT count(*) FILTER (WHERE "fiscal_year" IS NULL) AS "n_fiscal_year",
           count(*) FILTER (WHERE "provider" IS NULL) AS "n_provider",
           count(*) FILTER (WHERE "co2_factor_t_per_kwh" IS NULL) AS "n_co2_factor_t_per_kwh",
           count(*) FILTER (WHERE "valid_from" IS NULL) AS "n_valid_from",
           count(*) FILTER (WHERE "valid_to" IS NULL) AS "n_valid_to"
    FROM rel_load_emission_factors
),
uq_load_emission_factors AS (
    SELECT 'load_emission_factors' AS relation, 'unique' AS "check", 'fiscal_year,provider' AS columns,
           CAST(count(*) AS BIGINT) AS failures
    FROM (SELECT "fiscal_year", "provider" FROM rel_load_emission_factors GROUP BY "fiscal_year", "provider" HAVING count(*) > 1)
),
all_load_emission_factors AS (
    SELECT 'load_emission_factors' AS relation, 'not_null' AS "check", 'fiscal_year' AS columns, CAST("n_fiscal_year" AS BIGINT) AS failures FROM nn_load_emission_factors
    UNION ALL SELECT 'load_emission_factors' AS relation, 'not_null' AS "check", 'provider' AS columns, CAST("n_provider" AS BIGINT) AS failures FROM nn_load_emission_factors
    UNION ALL SELECT 'load_emission_factors' AS relation, 'not_null' AS "check", 'co2_factor_t_per_kwh' AS columns, CAST("n_co2_factor_t_per_kwh" AS BIGINT) AS failures FROM nn_load_emission_factors
    UNION ALL SELECT 'load_emission_factors' AS relation, 'not_null' AS "check", 'valid_from' AS columns, CAST("n_valid_from" AS BIGINT) AS failures FROM nn_load_emission_factors
    UNION ALL SELECT 'load_emission_factors' AS relation, 'not_null' AS "check", 'valid_to' AS columns, CAST("n_valid_to" AS BIGINT) AS failures FROM nn_load_emission_factors
    UNION ALL SELECT * FROM uq_load_emission_factors
)
SELECT relation, "check", columns, failures, failures = 0 AS passed FROM (
SELECT * FROM all_stage_readings
UNION ALL SELECT * FROM all_readings_fact
UNION ALL SELECT * FROM all_rollup_30min
UNION ALL SELECT * FROM all_rollup_hourly
UNION ALL SELECT * FROM all_rollup_daily
UNION ALL SELECT * FROM all_rollup_weekly
UNION ALL SELECT * FROM all_rollup_monthly
UNION ALL SELECT * FROM all_date_dimension
UNION ALL SELECT * FROM all_time_of_day_dimension
UNION ALL SELECT * FROM all_daily_profile
UNION ALL SELECT * FROM all_peak_periods
UNION ALL SELECT * FROM all_demand_supply_balance
UNION ALL SELECT * FROM all_solar_year_over_year
UNION ALL SELECT * FROM all_demand_supply_kpi
UNION ALL SELECT * FROM all_executive_summary
UNION ALL SELECT * FROM all_load_electricity_rates
UNION ALL SELECT * FROM all_load_emission_factors
)
