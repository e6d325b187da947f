-- Feed rows and in-scope policies sharing a number several policies hold.
WITH plans_hl(plan, coverage) AS (
  VALUES
    ('Medicare Supplement Plan A', 'Medicare Supplement'),
    ('Medicare Supplement Plan B', 'Medicare Supplement'),
    ('Medicare Supplement Plan C', 'Medicare Supplement'),
    ('Medicare Supplement Plan D', 'Medicare Supplement'),
    ('Medicare Supplement Plan F', 'Medicare Supplement'),
    ('Medicare Supplement Plan G', 'Medicare Supplement'),
    ('Medicare Supplement Plan N', 'Medicare Supplement'),
    ('Medicare Supplement Plan High F', 'Medicare Supplement'),
    ('Medicare Supplement Plan High G', 'Medicare Supplement'),
    ('Medicare Supplement Base', 'Medicare Supplement'),
    ('Medicare Supplement Copay Base', 'Medicare Supplement'),
    ('Med Supp MN Base Copay 2010', 'Medicare Supplement'),
    ('Med Supp MN Base Hi Ded F 2010', 'Medicare Supplement'),
    ('MN Bae & Riders no Rx', 'Medicare Supplement'),
    ('Recovery Care', 'Medicare Supplement'),
    ('Cancer Only', 'Cancer, Heart Attack & Stroke'),
    ('Cancer and Heart Attack or Stroke', 'Cancer, Heart Attack & Stroke'),
    ('First Diagnosis Cancer Lump Sum', 'Cancer, Heart Attack & Stroke'),
    ('Heart Attack or Stroke', 'Cancer, Heart Attack & Stroke'),
    ('Cancer Insurance', 'Cancer, Heart Attack & Stroke'),
    ('Heart Attack or Stroke Insurance', 'Cancer, Heart Attack & Stroke'),
    ('Cancer Insurance with Recurrence Benefit', 'Cancer, Heart Attack & Stroke'),
    ('Heart Attack or Stroke Insurance with Recurrence Benefit', 'Cancer, Heart Attack & Stroke'),
    ('Dental Only 1000', 'DVH'),
    ('Dental Only 1500', 'DVH'),
    ('Dental Only 2000', 'DVH'),
    ('Dental Vision Hearing 1000', 'DVH'),
    ('Dental Vision Hearing 1500', 'DVH'),
    ('Dental Vision Hearing 2000', 'DVH'),
    ('Hospital Indemnity', 'Hospital Indemnity'),
    ('HIP Flex Daily Hospital Indemnity', 'Hospital Indemnity'),
    ('HIP Flex Hospital Admission Indemnity', 'Hospital Indemnity'),
    ('ACC Final Exp Level', 'Life (Final Expense)'),
    ('Final Expense Level Benefit', 'Life (Final Expense)')
),
l_hl AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE (starts_with(file_name, 'landing/aldermoor/') OR contains(file_name, '/landing/aldermoor/'))
    AND contains(regexp_extract(file_name, '[^/]*$'), 'Enrollment_Status')
    AND ends_with(regexp_extract(file_name, '[^/]*$'), '.txt')
),
s_hl AS (
  SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l_hl
),
raw_hl AS (
  SELECT file_name AS source_file, line_no,
    nullif(CASE WHEN starts_with(f[1], '"') THEN replace(substring(f[1], 2, length(f[1]) - 2), '""', '"') ELSE f[1] END, '') AS company,
    nullif(CASE WHEN starts_with(f[2], '"') THEN replace(substring(f[2], 2, length(f[2]) - 2), '""', '"') ELSE f[2] END, '') AS policy,
    nullif(CASE WHEN starts_with(f[3], '"') THEN replace(substring(f[3], 2, length(f[3]) - 2), '""', '"') ELSE f[3] END, '') AS insured_first,
    nullif(CASE WHEN starts_with(f[4], '"') THEN replace(substring(f[4], 2, length(f[4]) - 2), '""', '"') ELSE f[4] END, '') AS insured_middle,
    nullif(CASE WHEN starts_with(f[5], '"') THEN replace(substring(f[5], 2, length(f[5]) - 2), '""', '"') ELSE f[5] END, '') AS insured_last,
    nullif(CASE WHEN starts_with(f[6], '"') THEN replace(substring(f[6], 2, length(f[6]) - 2), '""', '"') ELSE f[6] END, '') AS address_1,
    nullif(CASE WHEN starts_with(f[7], '"') THEN replace(substring(f[7], 2, length(f[7]) - 2), '""', '"') ELSE f[7] END, '') AS address_2,
    nullif(CASE WHEN starts_with(f[8], '"') THEN replace(substring(f[8], 2, length(f[8]) - 2), '""', '"') ELSE f[8] END, '') AS city,
    nullif(CASE WHEN starts_with(f[9], '"') THEN replace(substring(f[9], 2, length(f[9]) - 2), '""', '"') ELSE f[9] END, '') AS state,
    nullif(CASE WHEN starts_with(f[10], '"') THEN replace(substring(f[10], 2, length(f[10]) - 2), '""', '"') ELSE f[10] END, '') AS zip,
    nullif(CASE WHEN starts_with(f[11], '"') THEN replace(substring(f[11], 2, length(f[11]) - 2), '""', '"') ELSE f[11] END, '') AS telephone,
    nullif(CASE WHEN starts_with(f[12], '"') THEN replace(substring(f[12], 2, length(f[12]) - 2), '""', '"') ELSE f[12] END, '') AS hicn,
    nullif(CASE WHEN starts_with(f[13], '"') THEN replace(substring(f[13], 2, length(f[13]) - 2), '""', '"') ELSE f[13] END, '') AS ssn,
    nullif(CASE WHEN starts_with(f[14], '"') THEN replace(substring(f[14], 2, length(f[14]) - 2), '""', '"') ELSE f[14] END, '') AS status,
    nullif(CASE WHEN starts_with(f[15], '"') THEN replace(substring(f[15], 2, length(f[15]) - 2), '""', '"') ELSE f[15] END, '') AS status_reason,
    nullif(CASE WHEN starts_with(f[16], '"') THEN replace(substring(f[16], 2, length(f[16]) - 2), '""', '"') ELSE f[16] END, '') AS app_sig_date,
    nullif(CASE WHEN starts_with(f[17], '"') THEN replace(substring(f[17], 2, length(f[17]) - 2), '""', '"') ELSE f[17] END, '') AS eff_date,
    nullif(CASE WHEN starts_with(f[18], '"') THEN replace(substring(f[18], 2, length(f[18]) - 2), '""', '"') ELSE f[18] END, '') AS issued_date,
    nullif(CASE WHEN starts_with(f[19], '"') THEN replace(substring(f[19], 2, length(f[19]) - 2), '""', '"') ELSE f[19] END, '') AS term_date,
    nullif(CASE WHEN starts_with(f[20], '"') THEN replace(substring(f[20], 2, length(f[20]) - 2), '""', '"') ELSE f[20] END, '') AS plan_code,
    nullif(CASE WHEN starts_with(f[21], '"') THEN replace(substring(f[21], 2, length(f[21]) - 2), '""', '"') ELSE f[21] END, '') AS plan_desc,
    nullif(CASE WHEN starts_with(f[22], '"') THEN replace(substring(f[22], 2, length(f[22]) - 2), '""', '"') ELSE f[22] END, '') AS gross_ann_prem,
    nullif(CASE WHEN starts_with(f[23], '"') THEN replace(substring(f[23], 2, length(f[23]) - 2), '""', '"') ELSE f[23] END, '') AS modal_prem,
    nullif(CASE WHEN starts_with(f[24], '"') THEN replace(substring(f[24], 2, length(f[24]) - 2), '""', '"') ELSE f[24] END, '') AS bill_method,
    nullif(CASE WHEN starts_with(f[25], '"') THEN replace(substring(f[25], 2, length(f[25]) - 2), '""', '"') ELSE f[25] END, '') AS bill_mode,
    nullif(CASE WHEN starts_with(f[26], '"') THEN replace(substring(f[26], 2, length(f[26]) - 2), '""', '"') ELSE f[26] END, '') AS agent_number,
    nullif(CASE WHEN starts_with(f[27], '"') THEN replace(substring(f[27], 2, length(f[27]) - 2), '""', '"') ELSE f[27] END, '') AS agent_full_name,
    nullif(CASE WHEN starts_with(f[28], '"') THEN replace(substring(f[28], 2, length(f[28]) - 2), '""', '"') ELSE f[28] END, '') AS application_id,
    nullif(CASE WHEN starts_with(f[29], '"') THEN replace(substring(f[29], 2, length(f[29]) - 2), '""', '"') ELSE f[29] END, '') AS insured_birth_date,
    nullif(CASE WHEN starts_with(f[30], '"') THEN replace(substring(f[30], 2, length(f[30]) - 2), '""', '"') ELSE f[30] END, '') AS uw_code,
    nullif(CASE WHEN starts_with(f[31], '"') THEN replace(substring(f[31], 2, length(f[31]) - 2), '""', '"') ELSE f[31] END, '') AS paid_to_date,
    nullif(CASE WHEN starts_with(f[32], '"') THEN replace(substring(f[32], 2, length(f[32]) - 2), '""', '"') ELSE f[32] END, '') AS issue_state,
    nullif(CASE WHEN starts_with(f[33], '"') THEN replace(substring(f[33], 2, length(f[33]) - 2), '""', '"') ELSE f[33] END, '') AS orig_annualized_premium,
    nullif(CASE WHEN starts_with(f[34], '"') THEN replace(substring(f[34], 2, length(f[34]) - 2), '""', '"') ELSE f[34] END, '') AS agent_split_perc,
    nullif(CASE WHEN starts_with(f[35], '"') THEN replace(substring(f[35], 2, length(f[35]) - 2), '""', '"') ELSE f[35] END, '') AS household_discount,
    nullif(CASE WHEN starts_with(f[36], '"') THEN replace(substring(f[36], 2, length(f[36]) - 2), '""', '"') ELSE f[36] END, '') AS issue_age,
    nullif(CASE WHEN starts_with(f[37], '"') THEN replace(substring(f[37], 2, length(f[37]) - 2), '""', '"') ELSE f[37] END, '') AS agency_number,
    nullif(CASE WHEN starts_with(f[38], '"') THEN replace(substring(f[38], 2, length(f[38]) - 2), '""', '"') ELSE f[38] END, '') AS email_address,
    nullif(CASE WHEN starts_with(f[39], '"') THEN replace(substring(f[39], 2, length(f[39]) - 2), '""', '"') ELSE f[39] END, '') AS gender
  FROM s_hl
),
typed_hl AS (
  SELECT source_file, line_no, 'Aldermoor' AS carrier, policy AS number, status_reason AS raw_status,
    insured_last AS last_name,
    CASE WHEN regexp_matches(CASE WHEN length(insured_birth_date) = 7 THEN '0' || insured_birth_date ELSE insured_birth_date END, '^[0-9]{8}$') THEN CAST(try_strptime(CASE WHEN length(insured_birth_date) = 7 THEN '0' || insured_birth_date ELSE insured_birth_date END, '%m%d%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_matches(eff_date, '^[0-9]{8}$') THEN CAST(try_strptime(eff_date, '%Y%m%d') AS DATE) END AS eff_date,
    CASE WHEN regexp_matches(issued_date, '^[0-9]{8}$') THEN CAST(try_strptime(issued_date, '%Y%m%d') AS DATE) END AS issued_date,
    CASE WHEN regexp_matches(term_date, '^[0-9]{8}$') THEN CAST(try_strptime(term_date, '%Y%m%d') AS DATE) END AS term_date,
    plans_hl.coverage, zip
  FROM raw_hl LEFT JOIN plans_hl ON plans_hl.plan = raw_hl.plan_desc
),
norm_hl AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '_' || CAST(month(birth_date) AS VARCHAR) || '_'
      || CAST(day(birth_date) AS VARCHAR) || '_'
      || CASE WHEN ltrim(zip, '0') = '' AND zip <> '' THEN '0' ELSE ltrim(zip, '0') END
      || '_Aldermoor_' || CAST(year(eff_date) AS VARCHAR) || '_' || CAST(month(eff_date) AS VARCHAR) || '_'
      || CAST(day(eff_date) AS VARCHAR) || '_' || coverage AS match_key
  FROM typed_hl
),
l_dl AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE (starts_with(file_name, 'landing/brightwell/') OR contains(file_name, '/landing/brightwell/'))
    AND contains(regexp_extract(file_name, '[^/]*$'), 'EP10')
),
s_dl AS (
  SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l_dl
),
h_dl AS (
  SELECT file_name, list_transform(f, lambda x: lower(CASE WHEN starts_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END)) AS header FROM s_dl WHERE line_no = 1
),
raw_dl AS (
  SELECT d.file_name AS source_file, d.line_no,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'umid')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'umid')], 2, length(d.f[list_position(h_dl.header, 'umid')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'umid')] END, '') AS umid,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'member')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'member')], 2, length(d.f[list_position(h_dl.header, 'member')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'member')] END, '') AS member,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'dob')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'dob')], 2, length(d.f[list_position(h_dl.header, 'dob')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'dob')] END, '') AS dob,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'gender')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'gender')], 2, length(d.f[list_position(h_dl.header, 'gender')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'gender')] END, '') AS gender,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'address')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'address')], 2, length(d.f[list_position(h_dl.header, 'address')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'address')] END, '') AS address,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'city')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'city')], 2, length(d.f[list_position(h_dl.header, 'city')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'city')] END, '') AS city,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'state')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'state')], 2, length(d.f[list_position(h_dl.header, 'state')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'state')] END, '') AS state,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'zip')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'zip')], 2, length(d.f[list_position(h_dl.header, 'zip')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'zip')] END, '') AS zip,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'phone')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'phone')], 2, length(d.f[list_position(h_dl.header, 'phone')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'phone')] END, '') AS phone,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'product')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'product')], 2, length(d.f[list_position(h_dl.header, 'product')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'product')] END, '') AS product,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'plan_name')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'plan_name')], 2, length(d.f[list_position(h_dl.header, 'plan_name')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'plan_name')] END, '') AS plan_name,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'eff_date')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'eff_date')], 2, length(d.f[list_position(h_dl.header, 'eff_date')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'eff_date')] END, '') AS eff_date,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'term_date')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'term_date')], 2, length(d.f[list_position(h_dl.header, 'term_date')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'term_date')] END, '') AS term_date,
    nullif(CASE WHEN starts_with(d.f[list_position(h_dl.header, 'agent_id')], '"') THEN replace(substring(d.f[list_position(h_dl.header, 'agent_id')], 2, length(d.f[list_position(h_dl.header, 'agent_id')]) - 2), '""', '"') ELSE d.f[list_position(h_dl.header, 'agent_id')] END, '') AS agent_id
  FROM s_dl d LEFT JOIN h_dl ON h_dl.file_name = d.file_name
  WHERE d.line_no > 1
),
kept_dl AS (
  SELECT * FROM raw_dl WHERE (product IS NULL OR product <> 'Current MES') AND dob IS NOT NULL
),
typed_dl AS (
  SELECT source_file, line_no, 'Brightwell' AS carrier, umid AS number, term_date AS raw_status,
    upper(substring(split_part(replace(member, ' ', ''), ',', 1), 1, 1))
      || lower(substring(split_part(replace(member, ' ', ''), ',', 1), 2)) AS last_name,
    CASE WHEN regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_matches(eff_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(eff_date, '%m/%d/%Y') AS DATE) END AS eff_date,
    CASE WHEN regexp_matches(term_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(term_date, '%m/%d/%Y') AS DATE) END AS term_date,
    CASE CASE WHEN contains(product, 'HMO') THEN replace(product, ' ', '') ELSE product END
      WHEN 'PDP' THEN 'Rx (Part D)'
      WHEN 'HMO' THEN 'Medicare Advantage'
      WHEN 'PPO' THEN 'Medicare Advantage'
      WHEN 'CP-HMO' THEN 'Medicare Advantage'
      WHEN 'Current MES' THEN 'Medicare Supplement'
    END AS coverage,
    zip
  FROM kept_dl
),
norm_dl AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '_' || CAST(month(birth_date) AS VARCHAR) || '_'
      || CAST(day(birth_date) AS VARCHAR) || '_'
      || CASE WHEN ltrim(zip, '0') = '' AND zip <> '' THEN '0' ELSE ltrim(zip, '0') END
      || '_Brightwell_' || CAST(year(eff_date) AS VARCHAR) || '_' || CAST(month(eff_date) AS VARCHAR) || '_'
      || CAST(day(eff_date) AS VARCHAR) || '_' || coverage AS match_key
  FROM typed_dl
),
l_fw AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE starts_with(regexp_extract(file_name, '[^/]*$'), 'Status_') AND ends_with(file_name, '.dat')
),
raw_fw AS (
  SELECT file_name AS source_file, line_no,
    nullif(regexp_replace(substring(line, 34, 2), '^[ \t]+|[ \t]+$', '', 'g'), '') AS product,
    nullif(regexp_replace(substring(line, 37, 35), '^[ \t]+|[ \t]+$', '', 'g'), '') AS member,
    nullif(regexp_replace(substring(line, 122, 1), '^[ \t]+|[ \t]+$', '', 'g'), '') AS status_code,
    nullif(regexp_replace(substring(line, 147, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS eff_date,
    nullif(regexp_replace(substring(line, 163, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS term_date,
    nullif(regexp_replace(substring(line, 173, 8), '^[ \t]+|[ \t]+$', '', 'g'), '') AS dob,
    nullif(regexp_replace(substring(line, 333, 5), '^[ \t]+|[ \t]+$', '', 'g'), '') AS zip,
    nullif(regexp_replace(substring(line, 863, 15), '^[ \t]+|[ \t]+$', '', 'g'), '') AS umid
  FROM l_fw
),
typed_fw AS (
  SELECT source_file, line_no, 'Dunmore' AS carrier,
    CASE WHEN regexp_matches(umid, '^[0-9]{10}$') THEN substring(umid, 1, 9) || '-' || substring(umid, 10, 1)
         WHEN regexp_matches(umid, '^[0-9]{9}$') THEN '0' || substring(umid, 1, 8) || '-' || substring(umid, 9, 1)
    END AS number,
    status_code AS raw_status,
    upper(substring(member, 1, 1)) || lower(substring(member, 2)) AS last_name,
    CASE WHEN regexp_matches(dob, '^[0-9]{8}$') THEN CAST(try_strptime(dob, '%m%d%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_matches(eff_date, '^[0-9]{8}$') THEN CAST(try_strptime(eff_date, '%m%d%Y') AS DATE) END
      AS eff_date,
    term_date, zip,
    CASE WHEN product = 'MS' THEN 'Medicare Supplement' END AS coverage
  FROM raw_fw WHERE eff_date IS NOT NULL
),
norm_fw AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '_' || CAST(month(birth_date) AS VARCHAR) || '_'
      || CAST(day(birth_date) AS VARCHAR) || '_'
      || CASE WHEN ltrim(zip, '0') = '' AND zip <> '' THEN '0' ELSE ltrim(zip, '0') END
      || '_Dunmore_' || CAST(year(eff_date) AS VARCHAR) || '_' || CAST(month(eff_date) AS VARCHAR) || '_'
      || CAST(day(eff_date) AS VARCHAR) || '_' || coverage AS match_key
  FROM typed_fw
),
policies_x_xm AS (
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
parties_x_xm AS (
  SELECT file_name AS source_file, element_no,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '^\s*<Party\b[^>]*\bid="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS party_id,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<FirstName>([^<]*)</FirstName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS first_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<LastName>([^<]*)</LastName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS last_name,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<BirthDate>([^<]*)</BirthDate>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS birth_date,
    nullif(replace(replace(replace(replace(replace(regexp_extract(fragment, '<Gender>([^<]*)</Gender>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS gender
  FROM (SELECT DISTINCT ON (file_name, element_no) file_name, element_no, fragment FROM policy_xml) e
  WHERE regexp_matches(fragment, '^\s*<Party[\s>/]')
),
people_xm AS (
  SELECT source_file, party_id,
         arg_max_null(first_name, element_no) AS first_name, arg_max_null(last_name, element_no) AS last_name,
         arg_max_null(birth_date, element_no) AS birth_date, arg_max_null(gender, element_no) AS gender
  FROM parties_x_xm WHERE party_id IS NOT NULL GROUP BY source_file, party_id
),
resolved_xm AS (
  SELECT p.*, pp.first_name, pp.last_name, pp.birth_date, pp.gender
  FROM policies_x_xm p LEFT JOIN people_xm pp ON pp.source_file = p.source_file AND pp.party_id = p.party_id
),
typed_x_xm AS (
  SELECT source_file, element_no, 'Cobalt Mutual' AS carrier, pol_number AS number, policy_status AS raw_status,
    upper(substring(last_name, 1, 1)) || lower(substring(last_name, 2)) AS last_name,
    CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, CASE WHEN regexp_matches(eff_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(eff_date, '%Y-%m-%d') AS DATE) END AS eff_date, CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END AS issued_date,
    CASE WHEN starts_with(pol_number, 'MOO') THEN 'Rx (Part D)'
         WHEN product_type = 'ACCIDENT AND HEALTH' THEN 'Medicare Supplement' END AS coverage,
    jurisdiction
  FROM resolved_xm
  WHERE last_name IS NOT NULL AND birth_date IS NOT NULL AND eff_date IS NOT NULL
),
norm_x_xm AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '-' || CAST(month(birth_date) AS VARCHAR) || '-' || CAST(day(birth_date) AS VARCHAR) || '_' || jurisdiction || '_Cobalt Mutual_' || CAST(year(eff_date) AS VARCHAR) || '-' || CAST(month(eff_date) AS VARCHAR) || '-' || CAST(day(eff_date) AS VARCHAR)
      || CASE WHEN coverage IS NOT NULL THEN '_' || coverage ELSE '' END AS match_key
  FROM typed_x_xm
),
feed_all AS (
  SELECT 'headerless' AS profile, source_file, line_no AS row_no, number, raw_status, match_key FROM norm_hl
  UNION ALL SELECT 'delimited', source_file, line_no, number, raw_status, match_key FROM norm_dl
  UNION ALL SELECT 'fixed_width', source_file, line_no, number, raw_status, match_key FROM norm_fw
  UNION ALL SELECT 'xml', source_file, element_no, number, raw_status, match_key FROM norm_x_xm
),
parents(profile, parent_name, guarded) AS (
  VALUES ('headerless', 'Aldermoor Health', false), ('delimited', 'Brightwell Benefits', true),
         ('xml', 'Cobalt Mutual', false), ('fixed_width', 'Dunmore Assurance', true)
),
scope_all AS (
  SELECT pa.profile, pa.guarded, p.id, p.match_key, p.days_in_force, p.status,
         CASE WHEN upper(substring(p.number, 1, 1)) || lower(substring(p.number, 2)) = 'Unknown'
              THEN 'Unknown' ELSE p.number END AS number
  FROM policies p
  JOIN carriers c ON c.id = p.carrier_id
  JOIN carriers pc ON pc.id = c.parent_id
  JOIN parents pa ON pa.parent_name = pc.name
),
counts AS (SELECT number, count(*) AS n FROM policies GROUP BY number),
exact AS (
  SELECT f.profile, f.source_file, f.row_no, s.id, f.number, f.raw_status, s.days_in_force
  FROM feed_all f
  JOIN scope_all s ON s.profile = f.profile AND s.number = f.number
  LEFT JOIN counts c ON c.number = s.number
  WHERE f.number <> 'Unknown' AND (NOT s.guarded OR c.n = 1)
),
singles AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY profile, number) AS cnt FROM feed_all) WHERE cnt = 1
),
unmatched AS (
  SELECT f.* FROM feed_all f
  WHERE NOT EXISTS (SELECT 1 FROM exact e WHERE e.profile = f.profile AND e.source_file = f.source_file
                    AND e.row_no = f.row_no)
),
residual AS (
  SELECT profile, source_file, row_no, number, raw_status, match_key FROM unmatched u
  WHERE profile IN ('headerless', 'xml', 'delimited')
    AND EXISTS (SELECT 1 FROM singles s WHERE s.profile = u.profile AND s.source_file = u.source_file
                AND s.row_no = u.row_no)
  UNION
  SELECT profile, source_file, row_no, number, raw_status, match_key FROM feed_all f
  WHERE profile = 'delimited' AND number IN (SELECT number FROM counts WHERE n > 1)
  UNION ALL
  SELECT profile, source_file, row_no, number, raw_status, match_key FROM (
    SELECT *, row_number() OVER (PARTITION BY number, raw_status, match_key ORDER BY source_file, row_no) AS k
    FROM unmatched WHERE profile = 'fixed_width'
  ) WHERE k = 1
),
candidates AS (
  SELECT * FROM scope_all s
  WHERE s.number = 'Unknown' OR (s.guarded AND s.number IN (SELECT number FROM counts WHERE n > 1))
),
composite AS (
  SELECT r.profile, r.source_file, r.row_no, c.id, r.number, r.raw_status, c.days_in_force
  FROM residual r JOIN candidates c ON c.profile = r.profile AND c.match_key = r.match_key
)
SELECT f.profile, 'feed' AS side, f.source_file || ':' || CAST(f.row_no AS VARCHAR) AS ref, f.number, f.match_key
FROM feed_all f
WHERE f.profile IN ('delimited', 'fixed_width') AND f.number IN (SELECT number FROM counts WHERE n > 1)
UNION ALL
SELECT s.profile, 'master', s.id, s.number, s.match_key
FROM scope_all s
WHERE s.profile IN ('delimited', 'fixed_width') AND s.number IN (SELECT number FROM counts WHERE n > 1)
  AND s.number IN (SELECT number FROM feed_all f WHERE f.profile = s.profile)
