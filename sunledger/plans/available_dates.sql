-- Distinct raw date texts, unfiltered, sorted byte-wise with null last.
SELECT DISTINCT date FROM power_readings ORDER BY date NULLS LAST
