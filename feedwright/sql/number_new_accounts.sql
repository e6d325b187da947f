-- Unnumbered accounts get consecutive ids after the highest existing one.
WITH m AS (SELECT coalesce(max(seq_no), 0) AS m FROM accounts)
SELECT id, seq_no, false AS is_new FROM accounts WHERE seq_no IS NOT NULL
UNION ALL
SELECT a.id, m.m + row_number() OVER (ORDER BY a.created_at, a.id) AS seq_no, true AS is_new
FROM accounts a, m
WHERE a.seq_no IS NULL
