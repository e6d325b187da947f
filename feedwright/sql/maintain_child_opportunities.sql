-- Final upkeep table: surviving rows plus one generated child per line of each surviving live parent.
WITH RECURSIVE removed(id) AS (
  SELECT id FROM opportunities WHERE is_deleted
  UNION
  SELECT o.id FROM opportunities o JOIN removed r ON o.parent_id = r.id
),
surv AS (SELECT * FROM opportunities WHERE id NOT IN (SELECT id FROM removed)),
lines(line) AS (VALUES ('Life'), ('Health'), ('Dental'), ('Vision'))
SELECT 'existing' AS kind, id, parent_id, line FROM surv
UNION ALL
SELECT 'generated' AS kind, CAST(NULL AS VARCHAR) AS id, s.id AS parent_id, l.line
FROM surv s JOIN lines l ON contains(s.lines, l.line)
WHERE s.lines IS NOT NULL AND NOT s.is_deleted
