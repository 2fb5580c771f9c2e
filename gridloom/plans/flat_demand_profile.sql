-- Flat SpecifiedDemandProfile: every demand fuel gets 1/8 in each timeslice of 2022-2050.
WITH f AS (
    SELECT DISTINCT code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END AS fuel
    FROM crosswalk WHERE kind = 'SpecifiedDemand'
)
SELECT 'GLOBAL' AS region, f.fuel, ts.timeslice, CAST(y.range AS INTEGER) AS year, CAST(0.125 AS DOUBLE) AS value
FROM f
CROSS JOIN (SELECT unnest(['S1D1','S1D2','S1D3','S1D4','S2D1','S2D2','S2D3','S2D4']) AS timeslice) ts
CROSS JOIN range(2022, 2051) y
