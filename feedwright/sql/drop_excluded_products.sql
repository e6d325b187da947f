-- Delimited rows whose product is not the excluded one; a null product is kept.
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE (starts_with(file_name, 'landing/brightwell/') OR contains(file_name, '/landing/brightwell/'))
    AND contains(regexp_extract(file_name, '[^/]*$'), 'EP10')
),
s AS (
  SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l
),
h AS (
  SELECT file_name, list_transform(f, lambda x: lower(CASE WHEN starts_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END)) AS header FROM s WHERE line_no = 1
),
raw AS (
  SELECT d.file_name AS source_file, d.line_no,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'umid')], '"') THEN replace(substring(d.f[list_position(h.header, 'umid')], 2, length(d.f[list_position(h.header, 'umid')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'umid')] END, '') AS umid,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'member')], '"') THEN replace(substring(d.f[list_position(h.header, 'member')], 2, length(d.f[list_position(h.header, 'member')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'member')] END, '') AS member,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'dob')], '"') THEN replace(substring(d.f[list_position(h.header, 'dob')], 2, length(d.f[list_position(h.header, 'dob')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'dob')] END, '') AS dob,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'gender')], '"') THEN replace(substring(d.f[list_position(h.header, 'gender')], 2, length(d.f[list_position(h.header, 'gender')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'gender')] END, '') AS gender,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'address')], '"') THEN replace(substring(d.f[list_position(h.header, 'address')], 2, length(d.f[list_position(h.header, 'address')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'address')] END, '') AS address,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'city')], '"') THEN replace(substring(d.f[list_position(h.header, 'city')], 2, length(d.f[list_position(h.header, 'city')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'city')] END, '') AS city,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'state')], '"') THEN replace(substring(d.f[list_position(h.header, 'state')], 2, length(d.f[list_position(h.header, 'state')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'state')] END, '') AS state,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'zip')], '"') THEN replace(substring(d.f[list_position(h.header, 'zip')], 2, length(d.f[list_position(h.header, 'zip')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'zip')] END, '') AS zip,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'phone')], '"') THEN replace(substring(d.f[list_position(h.header, 'phone')], 2, length(d.f[list_position(h.header, 'phone')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'phone')] END, '') AS phone,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'product')], '"') THEN replace(substring(d.f[list_position(h.header, 'product')], 2, length(d.f[list_position(h.header, 'product')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'product')] END, '') AS product,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'plan_name')], '"') THEN replace(substring(d.f[list_position(h.header, 'plan_name')], 2, length(d.f[list_position(h.header, 'plan_name')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'plan_name')] END, '') AS plan_name,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'eff_date')], '"') THEN replace(substring(d.f[list_position(h.header, 'eff_date')], 2, length(d.f[list_position(h.header, 'eff_date')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'eff_date')] END, '') AS eff_date,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'term_date')], '"') THEN replace(substring(d.f[list_position(h.header, 'term_date')], 2, length(d.f[list_position(h.header, 'term_date')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'term_date')] END, '') AS term_date,
    nullif(CASE WHEN starts_with(d.f[list_position(h.header, 'agent_id')], '"') THEN replace(substring(d.f[list_position(h.header, 'agent_id')], 2, length(d.f[list_position(h.header, 'agent_id')]) - 2), '""', '"') ELSE d.f[list_position(h.header, 'agent_id')] END, '') AS agent_id
  FROM s d LEFT JOIN h ON h.file_name = d.file_name
  WHERE d.line_no > 1
)
SELECT source_file, line_no, product FROM raw WHERE product IS NULL OR product <> 'Current MES'
