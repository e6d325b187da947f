-- Per file and number: the last present issue date and the last element's status.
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
)
SELECT source_file, pol_number,
  arg_max(issue_date, CASE WHEN issue_date IS NOT NULL THEN element_no END) AS issue_date,
  arg_max_null(policy_status, element_no) AS last_status
FROM policies_x WHERE pol_number IS NOT NULL
GROUP BY source_file, pol_number
