-- Delivered lines and distinct parameters per country and UTC day of the stamp.
SELECT country, CAST(timezone('UTC', submitted_at) AS DATE) AS day,
       count(*) AS lines, count(DISTINCT param) AS distinct_params
FROM national_rows
GROUP BY 1, 2
