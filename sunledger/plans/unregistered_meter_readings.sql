-- Meters sending readings without a catalogue row, with rows sent and the span of their dates.
SELECT meter_id, CAST(count(*) AS BIGINT) AS reading_rows,
       min(CAST(strptime(date, '%Y/%m/%d') AS DATE)) AS first_reading_date,
       max(CAST(strptime(date, '%Y/%m/%d') AS DATE)) AS last_reading_date
FROM power_readings
WHERE meter_id NOT IN (SELECT meter_id FROM meters)
GROUP BY 1
