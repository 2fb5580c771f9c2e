-- Agricultural residual capacity retired linearly over the retirement period.
WITH life AS (SELECT first(value) AS L FROM land_settings WHERE kind = 'retirement_years'),
caps AS (SELECT key, value FROM land_settings WHERE kind = 'residual_capacity' AND key IS NOT NULL),
rows AS (
    SELECT c.key, c.value, CAST(y.range AS INTEGER) AS year, life.L - (y.range - 2022) AS remaining, life.L
    FROM caps c CROSS JOIN life CROSS JOIN range(2022, 2051) y
)
SELECT 'GLOBAL' AS region, 'LND' || key AS technology, year, sum(value * remaining / L) AS value
FROM rows WHERE remaining > 0
GROUP BY 1, 2, 3
