-- Raw rows failing validation with the first failing reason; valid rows are not listed.
WITH c AS (
    SELECT r.*,
           CASE WHEN r.date IS NULL OR r.time IS NULL OR r.demand IS NULL OR r.solar IS NULL OR r.solar_ratio IS NULL THEN 'missing_field'
                WHEN NOT regexp_full_match(r.date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(r.date, '%Y/%m/%d') IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(r.time, '([01][0-9]|2[0-3]):[0-5][05]:00') THEN 'bad_time'
                WHEN r.meter_id NOT IN (SELECT meter_id FROM meters) THEN 'unknown_meter'
           END AS reason
    FROM power_readings r
)
SELECT meter_id, area_code, date, time, demand, solar, solar_ratio, ingested_at, reason FROM c WHERE reason IS NOT NULL
