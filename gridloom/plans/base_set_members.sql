-- Trimmed members of every base set with the first line that gives them.
SELECT set_name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS member, min(line_no) AS first_line
FROM base_members WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
GROUP BY 1, 2
