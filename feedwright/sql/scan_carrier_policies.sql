-- Policies of the companies whose parent carrier has each profile parent's name.
WITH parents(parent_name) AS (
  VALUES ('Aldermoor Health'), ('Brightwell Benefits'), ('Cobalt Mutual'), ('Dunmore Assurance')
),
companies AS (
  SELECT DISTINCT p.parent_name, c.id AS carrier_id
  FROM parents p
  JOIN carriers pc ON pc.name = p.parent_name
  JOIN carriers c ON c.parent_id = pc.id
)
SELECT co.parent_name, pol.id, pol.carrier_id,
       CASE WHEN upper(substring(pol.number, 1, 1)) || lower(substring(pol.number, 2)) = 'Unknown'
            THEN 'Unknown' ELSE pol.number END AS number,
       pol.match_key, pol.days_in_force, pol.status
FROM policies pol
JOIN companies co ON co.carrier_id = pol.carrier_id
