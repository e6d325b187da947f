-- Status aliases folded for comparison.
SELECT id, status,
       CASE status WHEN 'Terminated - Deceased' THEN 'Terminated'
                   WHEN 'Withdrawn_By_Choosing' THEN 'Withdrawn'
                   ELSE status END AS folded
FROM policies
