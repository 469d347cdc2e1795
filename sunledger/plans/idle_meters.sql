-- Catalogued meters that never sent any row.
SELECT meter_id, area_code, commissioned_on FROM meters
WHERE meter_id NOT IN (SELECT meter_id FROM power_readings)
