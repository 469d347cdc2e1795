-- The emission-factor lookup, unchanged.
SELECT fiscal_year, provider, co2_factor_t_per_kwh, valid_from, valid_to FROM emission_factors
