-- The tariff lookup, unchanged.
SELECT fiscal_year, rate_category, electricity_rate_yen_per_kwh, valid_from, valid_to FROM electricity_rates
