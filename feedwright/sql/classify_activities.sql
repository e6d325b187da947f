-- Tasks the timeline shows, with their timeline type.
WITH typed AS (
  SELECT id, parent_id, activity_date,
         CASE WHEN type IS NULL THEN 'Task'
              WHEN lower(type) = 'other' THEN 'Task'
              WHEN lower(type) = 'call' THEN 'Call'
              WHEN lower(type) = 'email' THEN 'Email'
              WHEN lower(type) = 'meeting' THEN 'Meeting' END AS timeline_type
  FROM tasks
)
SELECT id, parent_id, timeline_type, activity_date
FROM typed
WHERE timeline_type IS NOT NULL
  AND (timeline_type = 'Meeting' OR activity_date IS NOT NULL)
