-- One child per insurance line named (case-sensitively) in a live parent's lines text.
WITH lines(line) AS (VALUES ('Life'), ('Health'), ('Dental'), ('Vision'))
SELECT o.id AS parent_id, l.line
FROM opportunities o
JOIN lines l ON contains(o.lines, l.line)
WHERE o.lines IS NOT NULL AND NOT o.is_deleted
