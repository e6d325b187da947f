-- Fixed-width status lines cut into eight trimmed text fields.
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE starts_with(regexp_extract(file_name, '[^/]*$'), 'Status_') AND ends_with(file_name, '.dat')
),
raw AS (
  SELECT file_name AS source_file, line_no,
    nullif(regexp_replace(substring(line, 34, 2), '^[ \t]+|[ \t]+$', '', 'g'), '') AS product,
    nullif(regexp_replace(substring(line, 37, 35), '^[ \t]+|[ \t]+$', '', 'g'), '') AS member,
    nullif(regexp_replace(substring(line, 122, 1), '^[ \t]+|[ \t]+$', '', 'g'), '') AS status_code,
    nullif(regexp_replace(substring(line, 147, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS eff_date,
    nullif(regexp_replace(substring(line, 163, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS term_date,
    nullif(regexp_replace(substring(line, 173, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS dob,
    nullif(regexp_replace(substring(line, 333, 5), '^[ \t]+|[ \t]+$', '', 'g'), '') AS zip,
    nullif(regexp_replace(substring(line, 863, 15), '^[ \t]+|[ \t]+$', '', 'g'), '') AS umid
  FROM l
)
SELECT * FROM raw
