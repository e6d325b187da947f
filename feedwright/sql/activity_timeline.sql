-- Each record's ordered history: oldest first, undated last, ties by task id.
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
    AND parent_id IS NOT NULL
)
SELECT q.parent_id,
       CAST(row_number() OVER (PARTITION BY q.parent_id ORDER BY q.activity_date ASC NULLS LAST, q.id) AS INTEGER)
         AS position,
       q.id AS record_id, q.timeline_type, q.subject, q.description AS detail,
       q.activity_date AS actual_date,
       CASE WHEN q.activity_date IS NULL THEN NULL
            ELSE CAST(month(q.activity_date) AS VARCHAR) || '/' || CAST(day(q.activity_date) AS VARCHAR) || '/'
                 || CAST(year(q.activity_date) AS VARCHAR) END AS short_date,
       o.name AS assigned, c.name AS recipients,
       coalesce(lower(q.status) = 'complete', false) AS complete
FROM q
LEFT JOIN crm_entities o ON o.id = q.owner_id
LEFT JOIN crm_entities c ON c.id = q.contact_id
