-- One document per set: its trimmed members in first-line order.
WITH m AS (
    SELECT set_name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS member, min(line_no) AS fl FROM base_members
    WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0 GROUP BY 1, 2
)
SELECT set_name, count(*) AS member_count, list(member ORDER BY fl, member) AS members
FROM m GROUP BY set_name
