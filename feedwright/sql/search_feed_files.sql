-- Files whose lines or fragments contain the search token or an active policy's number.
WITH tokens AS (
  SELECT DISTINCT number AS token FROM policies WHERE status = 'Active' AND number IS NOT NULL AND number <> ''
  UNION
  SELECT 'AL000000000'
),
texts AS (
  SELECT DISTINCT file_name, line_no AS unit, line AS text FROM feed_lines
  UNION ALL
  SELECT DISTINCT file_name, element_no AS unit, fragment AS text FROM policy_xml
)
SELECT t.token, x.file_name, CAST(count(DISTINCT x.unit) AS BIGINT) AS hits
FROM tokens t JOIN texts x ON contains(x.text, t.token)
GROUP BY t.token, x.file_name
