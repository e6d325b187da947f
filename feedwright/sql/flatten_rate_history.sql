-- One row per successful response, date in range and requested currency present.
WITH ok AS (
  SELECT response_id, base AS column_base, body
  FROM rate_responses
  WHERE status_code = 200 AND json_valid(body)
),
days AS (
  SELECT response_id, coalesce(json_extract_string(body, '$.base'), column_base) AS base,
         body -> 'rates' AS rates, unnest(json_keys(body, '$.rates')) AS day
  FROM ok
  WHERE json_type(body, '$.rates') = 'OBJECT'
),
cur(currency) AS (VALUES ('USD'), ('CAD'), ('EUR'), ('GBP'), ('JPY'))
SELECT d.response_id, TRY_CAST(d.day AS DATE) AS rate_date, c.currency, d.base,
       TRY_CAST(json_extract_string(d.rates -> d.day, '$.' || c.currency) AS DOUBLE) AS rate
FROM days d, cur c
WHERE json_type(d.rates -> d.day, '$.' || c.currency) IS NOT NULL
  AND TRY_CAST(d.day AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2026-12-31'
