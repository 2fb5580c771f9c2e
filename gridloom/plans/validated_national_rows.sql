-- Every delivered national line, typed, with the first failed validation check.
SELECT country, param, line_no, submitted_at, region, technology, fuel, emission, timeslice,
       TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, value,
       CASE WHEN param IS NULL OR param NOT IN ('CapacityFactor', 'CapacityToActivityUnit', 'CapitalCost', 'FixedCost',
                 'VariableCost', 'EmissionActivityRatio', 'ResidualCapacity', 'OperationalLife',
                 'TotalAnnualMaxCapacity', 'SpecifiedAnnualDemand', 'AvailabilityFactor',
                 'TotalTechnologyAnnualActivityUpperLimit') THEN 'unknown_param'
            WHEN (param = 'SpecifiedAnnualDemand' AND fuel IS NULL)
              OR (param <> 'SpecifiedAnnualDemand' AND technology IS NULL) THEN 'missing_name'
            WHEN TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) IS NULL AND param NOT IN ('CapacityToActivityUnit', 'OperationalLife') THEN 'bad_year'
            WHEN TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) IS NULL AND param IN ('VariableCost', 'EmissionActivityRatio') THEN 'bad_mode'
            WHEN value IS NULL THEN 'missing_value' END AS problem
FROM national_rows
