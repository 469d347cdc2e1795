-- Per catalogue row and day of service: category of the latest contract that had started.
WITH c AS (
    SELECT meter_id, effective_from, max(lower(trim(tariff_category))) AS tariff_category
    FROM meter_contracts WHERE effective_from IS NOT NULL GROUP BY 1, 2
),
d AS (
    SELECT meter_id, CAST(unnest(generate_series(commissioned_on, least(decommissioned_on, DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM meters
)
SELECT d.meter_id, d.day, c.tariff_category
FROM d ASOF LEFT JOIN c ON d.meter_id = c.meter_id AND d.day >= c.effective_from
