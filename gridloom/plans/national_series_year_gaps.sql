-- Missing years inside each national series' own span within 2022-2050.
WITH t AS (
    SELECT DISTINCT country, param, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS y
    FROM national_rows WHERE technology IS NOT NULL
)
SELECT country, param, technology, min(y) AS first_year, max(y) AS last_year, count(*) AS years_present,
       CAST(max(y) - min(y) + 1 - count(*) AS BIGINT) AS missing
FROM t WHERE y BETWEEN 2022 AND 2050
GROUP BY 1, 2, 3
