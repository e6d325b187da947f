-- Survivors of deleting flagged rows and, transitively, their descendants.
WITH RECURSIVE removed(id) AS (
  SELECT id FROM opportunities WHERE is_deleted
  UNION
  SELECT o.id FROM opportunities o JOIN removed r ON o.parent_id = r.id
)
SELECT id, parent_id, lines, line
FROM opportunities
WHERE id NOT IN (SELECT id FROM removed)
