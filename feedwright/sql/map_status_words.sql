-- XML feed rows paired with in-scope policies of the same number, status mapped.
WITH status_words(word, status) AS (VALUES ('issued', 'Active'), ('pending', 'Pending Carrier Approval'), ('declined', 'Declined'), ('withdrawn', 'Withdrawn'), ('not taken', 'Withdrawn'), ('incomplete', 'Withdrawn'), ('canceled', 'tenure'), ('closed', 'tenure')),
policies_x AS (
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
),
typed_x AS (
  SELECT source_file, element_no, 'Cobalt Mutual' AS carrier, pol_number AS number, policy_status AS raw_status,
    upper(substring(last_name, 1, 1)) || lower(substring(last_name, 2)) AS last_name,
    CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, CASE WHEN regexp_matches(eff_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(eff_date, '%Y-%m-%d') AS DATE) END AS eff_date, CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END AS issued_date,
    CASE WHEN starts_with(pol_number, 'MOO') THEN 'Rx (Part D)'
         WHEN product_type = 'ACCIDENT AND HEALTH' THEN 'Medicare Supplement' END AS coverage,
    jurisdiction
  FROM resolved
  WHERE last_name IS NOT NULL AND birth_date IS NOT NULL AND eff_date IS NOT NULL
),
norm_x AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '-' || CAST(month(birth_date) AS VARCHAR) || '-' || CAST(day(birth_date) AS VARCHAR) || '_' || jurisdiction || '_Cobalt Mutual_' || CAST(year(eff_date) AS VARCHAR) || '-' || CAST(month(eff_date) AS VARCHAR) || '-' || CAST(day(eff_date) AS VARCHAR)
      || CASE WHEN coverage IS NOT NULL THEN '_' || coverage ELSE '' END AS match_key
  FROM typed_x
),
scope AS (
  SELECT p.id, CASE WHEN upper(substring(p.number, 1, 1)) || lower(substring(p.number, 2)) = 'Unknown'
                    THEN 'Unknown' ELSE p.number END AS number, p.days_in_force
  FROM policies p
  JOIN carriers c ON c.id = p.carrier_id
  JOIN carriers pc ON pc.id = c.parent_id AND pc.name = 'Cobalt Mutual'
)
SELECT n.source_file, n.element_no, s.id, n.raw_status, s.days_in_force,
  CASE WHEN w.status = 'tenure' THEN CASE WHEN s.days_in_force < 90 THEN 'Withdrawn' ELSE 'Terminated' END
       ELSE w.status END AS status
FROM norm_x n JOIN scope s ON s.number = n.number
LEFT JOIN status_words w ON w.word = lower(n.raw_status)
WHERE s.number <> 'Unknown'
