-- The latest response's quote of each pair and day, carried over the days without one.
WITH ok AS (
  SELECT response_id, requested_at, base AS column_base, body
  FROM rate_responses
  WHERE status_code = 200 AND json_valid(body)
),
days AS (
  SELECT response_id, requested_at, coalesce(json_extract_string(body, '$.base'), column_base) AS base,
         body -> 'rates' AS rates, unnest(json_keys(body, '$.rates')) AS day
  FROM ok
  WHERE json_type(body, '$.rates') = 'OBJECT'
),
cur(currency) AS (VALUES ('USD'), ('CAD'), ('EUR'), ('GBP'), ('JPY')),
quotes AS (
  SELECT d.response_id, d.requested_at, d.base, c.currency, TRY_CAST(d.day AS DATE) AS day,
         TRY_CAST(json_extract_string(d.rates -> d.day, '$.' || c.currency) AS DOUBLE) AS rate
  FROM days d, cur c
  WHERE TRY_CAST(d.day AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2026-12-31'
),
daily AS (
  SELECT base, currency, day, rate
  FROM quotes
  WHERE base IS NOT NULL AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY base, currency, day ORDER BY requested_at DESC, response_id DESC) = 1
),
spans AS (
  SELECT base, currency, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS rate_date
  FROM daily
  GROUP BY base, currency
)
SELECT s.base, s.currency, s.rate_date, q.rate, q.day AS quoted_on
FROM spans s ASOF JOIN daily q ON s.base = q.base AND s.currency = q.currency AND s.rate_date >= q.day
