-- Each configured land technology capital cost repeated for every model year.
SELECT 'GLOBAL' AS region, key AS technology, CAST(y.range AS INTEGER) AS year, value
FROM land_settings CROSS JOIN range(2022, 2051) y
WHERE kind = 'capital_cost' AND key IS NOT NULL
