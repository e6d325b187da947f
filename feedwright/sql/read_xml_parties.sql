-- One row per Party element: its id and optional person fields.
WITH parties_x AS (
  SELECT file_name AS source_file, element_no,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '^\s*<Party\b[^>]*\bid="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS party_id,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<FirstName>([^<]*)</FirstName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS first_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<LastName>([^<]*)</LastName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS last_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<BirthDate>([^<]*)</BirthDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS birth_date,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<Gender>([^<]*)</Gender>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS gender
  FROM (SELECT DISTINCT ON (file_name, element_no) file_name, element_no, fragment FROM policy_xml) e
  WHERE regexp_matches(fragment, '^\s*<Party[\s>/]')
)
SELECT * FROM parties_x
