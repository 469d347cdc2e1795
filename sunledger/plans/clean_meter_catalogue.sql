-- The catalogue with NFC-normalised, space-collapsed labels and normalised known categories.
WITH c AS (
    SELECT meter_id, area_code,
           CASE WHEN meter_label IS NOT NULL THEN trim(regexp_replace(nfc_normalize(meter_label), '\s+', ' ', 'g')) END AS meter_label,
           lower(trim(tariff_category)) AS tariff_category,
           solar_capacity, commissioned_on, decommissioned_on
    FROM meters
)
SELECT * FROM c WHERE tariff_category IN ('industrial', 'commercial', 'residential')
