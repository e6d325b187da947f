-- Owner and contact names of each qualifying task.
WITH typed AS (
  SELECT *, CASE WHEN type IS NULL THEN 'Task'
                 WHEN lower(type) = 'other' THEN 'Task'
                 WHEN lower(type) = 'call' THEN 'Call'
                 WHEN lower(type) = 'email' THEN 'Email'
                 WHEN lower(type) = 'meeting' THEN 'Meeting' END AS timeline_type
  FROM tasks
),
q AS (
  SELECT * FROM typed
  WHERE timeline_type IS NOT NULL AND (timeline_type = 'Meeting' OR activity_date IS NOT NULL)
)
SELECT q.id, o.name AS assigned, c.name AS recipients
FROM q
LEFT JOIN crm_entities o ON o.id = q.owner_id
LEFT JOIN crm_entities c ON c.id = q.contact_id
