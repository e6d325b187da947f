-- Per agency: files, pending, late, checkpoint and newest file.
WITH f AS (
  SELECT file_name, min(received_at) AS received_at, count(DISTINCT line_no) AS line_count, false AS from_xml
  FROM feed_lines GROUP BY file_name
  UNION ALL
  SELECT file_name, min(received_at), count(DISTINCT element_no), true
  FROM policy_xml GROUP BY file_name
),
p AS (
  SELECT *, regexp_extract(file_name, '[^/]*$') AS base FROM f
),
m AS (
  SELECT *,
    CASE WHEN from_xml AND (starts_with(file_name, 'landing/cobalt/') OR contains(file_name, '/landing/cobalt/'))
           THEN 'xml'
         WHEN NOT from_xml AND (starts_with(file_name, 'landing/aldermoor/') OR contains(file_name, '/landing/aldermoor/'))
              AND contains(base, 'Enrollment_Status') AND ends_with(base, '.txt') THEN 'headerless'
         WHEN NOT from_xml AND contains(base, 'EP10') THEN 'delimited'
         WHEN NOT from_xml AND starts_with(base, 'Status_')
              AND (starts_with(file_name, 'landing/dunmore/') OR contains(file_name, '/landing/dunmore/'))
           THEN 'fixed_width'
    END AS profile
  FROM p
),
manifest AS (
  SELECT profile,
         CASE WHEN profile IN ('headerless', 'xml') THEN split_part(base, '_', 1) ELSE split_part(base, '_', 2) END
           AS agency,
         file_name, CAST(received_at AS TIMESTAMP) AS received_at, CAST(line_count AS BIGINT) AS line_count
  FROM m WHERE profile IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY profile, agency ORDER BY sort_key DESC) - 1 AS INTEGER) AS rank
  FROM (
    SELECT manifest.*,
      CASE WHEN profile = 'delimited' AND len(string_split(regexp_extract(file_name, '[^/]*$'), '_')) >= 3
           THEN regexp_extract(file_name, '^(.*/)?[^/]*$', 1) || array_to_string(list_transform(
                  generate_series(1, len(string_split(regexp_extract(file_name, '[^/]*$'), '_'))),
                  lambda i: CASE WHEN i = 3 AND regexp_matches(string_split(regexp_extract(file_name, '[^/]*$'), '_')[3], '^[0-9]{8}$')
                            THEN substring(string_split(regexp_extract(file_name, '[^/]*$'), '_')[3], 5, 4)
                                 || substring(string_split(regexp_extract(file_name, '[^/]*$'), '_')[3], 1, 4)
                            ELSE string_split(regexp_extract(file_name, '[^/]*$'), '_')[i] END), '_')
           ELSE file_name END AS sort_key
    FROM manifest
  )
),
ck AS (
  SELECT agency, arg_max(file_name, recorded_at) AS checkpoint_file, max(recorded_at) AS checkpoint_at
  FROM checkpoints GROUP BY agency
),
withck AS (
  SELECT r.*, ck.checkpoint_file, ck.checkpoint_at,
    CASE WHEN ck.checkpoint_file IS NULL THEN NULL
         WHEN r.profile = 'delimited' AND len(string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_')) >= 3
           THEN regexp_extract(ck.checkpoint_file, '^(.*/)?[^/]*$', 1) || array_to_string(list_transform(
                  generate_series(1, len(string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_'))),
                  lambda i: CASE WHEN i = 3 AND regexp_matches(string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_')[3], '^[0-9]{8}$')
                            THEN substring(string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_')[3], 5, 4)
                                 || substring(string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_')[3], 1, 4)
                            ELSE string_split(regexp_extract(ck.checkpoint_file, '[^/]*$'), '_')[i] END), '_')
         ELSE ck.checkpoint_file END AS checkpoint_key
  FROM ranked r LEFT JOIN ck ON ck.agency = r.agency
),
pending AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY profile, agency ORDER BY sort_key) AS INTEGER) AS apply_order
  FROM withck WHERE checkpoint_file IS NULL OR sort_key > checkpoint_key
),
late AS (
  SELECT * FROM withck
  WHERE checkpoint_file IS NOT NULL AND sort_key <= checkpoint_key AND received_at > checkpoint_at
)
SELECT w.profile, w.agency, CAST(count(*) AS BIGINT) AS files,
  CAST((SELECT count(*) FROM pending p WHERE p.profile = w.profile AND p.agency = w.agency) AS BIGINT) AS pending,
  CAST((SELECT count(*) FROM late l WHERE l.profile = w.profile AND l.agency = w.agency) AS BIGINT) AS late,
  any_value(w.checkpoint_file) AS checkpoint_file,
  arg_min(w.file_name, w.rank) AS newest_file
FROM withck w GROUP BY w.profile, w.agency
