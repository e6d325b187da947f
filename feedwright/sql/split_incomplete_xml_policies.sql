-- Every policy element, marked incomplete when it lacks last name, birth date or effective date.
WITH policies_x AS (
  SELECT file_name AS source_file, element_no,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<PolNumber>([^<]*)</PolNumber>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS pol_number,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<PolicyStatus>([^<]*)</PolicyStatus>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS policy_status,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<Jurisdiction>([^<]*)</Jurisdiction>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS jurisdiction,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<EffDate>([^<]*)</EffDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS eff_date,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<IssueDate>([^<]*)</IssueDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS issue_date,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<LineOfBusiness>([^<]*)</LineOfBusiness>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS line_of_business,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<ProductType>([^<]*)</ProductType>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS product_type,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<ProductCode>([^<]*)</ProductCode>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS product_code,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<CarrierCode>([^<]*)</CarrierCode>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS carrier_code,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<PlanName>([^<]*)</PlanName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS plan_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<LifeParticipant\b[^>]*\bPartyID="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS party_id
  FROM (SELECT DISTINCT ON (file_name, element_no) file_name, element_no, fragment FROM policy_xml) e
  WHERE regexp_matches(fragment, '^\s*<Policy[\s>/]')
),
parties_x AS (
  SELECT file_name AS source_file, element_no,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '^\s*<Party\b[^>]*\bid="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS party_id,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<FirstName>([^<]*)</FirstName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS first_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<LastName>([^<]*)</LastName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS last_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<BirthDate>([^<]*)</BirthDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS birth_date,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<Gender>([^<]*)</Gender>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS gender
  FROM (SELECT DISTINCT ON (file_name, element_no) file_name, element_no, fragment FROM policy_xml) e
  WHERE regexp_matches(fragment, '^\s*<Party[\s>/]')
),
people AS (
  SELECT source_file, party_id,
         arg_max_null(first_name, element_no) AS first_name, arg_max_null(last_name, element_no) AS last_name,
         arg_max_null(birth_date, element_no) AS birth_date, arg_max_null(gender, element_no) AS gender
  FROM parties_x WHERE party_id IS NOT NULL GROUP BY source_file, party_id
),
resolved AS (
  SELECT p.*, pp.first_name, pp.last_name, pp.birth_date, pp.gender
  FROM policies_x p LEFT JOIN people pp ON pp.source_file = p.source_file AND pp.party_id = p.party_id
)
SELECT source_file, element_no, pol_number,
  last_name IS NULL OR birth_date IS NULL OR eff_date IS NULL AS incomplete,
  list_filter([CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN birth_date IS NULL THEN 'birth_date' END,
               CASE WHEN eff_date IS NULL THEN 'eff_date' END], lambda x: x IS NOT NULL) AS missing
FROM resolved
