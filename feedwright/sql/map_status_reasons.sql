-- Headerless feed rows paired with in-scope policies of the same number, status mapped.
WITH plans(plan, coverage) AS (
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
l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines
  WHERE (starts_with(file_name, 'landing/aldermoor/') OR contains(file_name, '/landing/aldermoor/'))
    AND contains(regexp_extract(file_name, '[^/]*$'), 'Enrollment_Status')
    AND ends_with(regexp_extract(file_name, '[^/]*$'), '.txt')
),
s AS (
  SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l
),
raw AS (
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
  FROM s
),
typed AS (
  SELECT source_file, line_no, 'Aldermoor' AS carrier, policy AS number, status_reason AS raw_status,
    insured_last AS last_name,
    CASE WHEN regexp_matches(CASE WHEN length(insured_birth_date) = 7 THEN '0' || insured_birth_date ELSE insured_birth_date END, '^[0-9]{8}$') THEN CAST(try_strptime(CASE WHEN length(insured_birth_date) = 7 THEN '0' || insured_birth_date ELSE insured_birth_date END, '%m%d%Y') AS DATE) END AS birth_date,
    CASE WHEN regexp_matches(eff_date, '^[0-9]{8}$') THEN CAST(try_strptime(eff_date, '%Y%m%d') AS DATE) END AS eff_date,
    CASE WHEN regexp_matches(issued_date, '^[0-9]{8}$') THEN CAST(try_strptime(issued_date, '%Y%m%d') AS DATE) END AS issued_date,
    CASE WHEN regexp_matches(term_date, '^[0-9]{8}$') THEN CAST(try_strptime(term_date, '%Y%m%d') AS DATE) END AS term_date,
    plans.coverage, zip
  FROM raw LEFT JOIN plans ON plans.plan = raw.plan_desc
),
norm AS (
  SELECT *,
    last_name || '_' || CAST(year(birth_date) AS VARCHAR) || '_' || CAST(month(birth_date) AS VARCHAR) || '_'
      || CAST(day(birth_date) AS VARCHAR) || '_'
      || CASE WHEN ltrim(zip, '0') = '' AND zip <> '' THEN '0' ELSE ltrim(zip, '0') END
      || '_Aldermoor_' || CAST(year(eff_date) AS VARCHAR) || '_' || CAST(month(eff_date) AS VARCHAR) || '_'
      || CAST(day(eff_date) AS VARCHAR) || '_' || coverage AS match_key
  FROM typed
),
scope AS (
  SELECT p.id, CASE WHEN upper(substring(p.number, 1, 1)) || lower(substring(p.number, 2)) = 'Unknown'
                    THEN 'Unknown' ELSE p.number END AS number, p.days_in_force
  FROM policies p
  JOIN carriers c ON c.id = p.carrier_id
  JOIN carriers pc ON pc.id = c.parent_id AND pc.name = 'Aldermoor Health'
)
SELECT n.source_file, n.line_no, s.id, n.raw_status, s.days_in_force,
  CASE
    WHEN n.raw_status IN ('Active', 'Approved Pending Payment', 'Approved DB Pending Pymt', 'Approved LB/EFT pending pmt') THEN 'Active'
    WHEN n.raw_status IN ('Pending Underwriting', 'Requirements Outstanding') THEN 'Pending Carrier Approval'
    WHEN n.raw_status IN ('Underwriting Decline', 'ESP Underwriting Decline', 'UW Replacement Decline', 'UW Deny Pre-screen Questions', 'Decline MedRx', 'Declined due to Milliman Intel', 'Closed-No Valid GI Document', 'Closed-Not Qualified for GI', 'your state is not approved') THEN 'Declined'
    WHEN n.raw_status IN ('App Withdrawn', 'App That was not Taken', 'Application entered in error', 'Cancelled after delivery', 'Closed-TI Not Completed', 'NB/UW Closed Incomplete', 'Reissue') THEN 'Withdrawn'
    WHEN n.raw_status IN ('Benefit Exhausted', 'Closed-Wrong Application', 'Lapsed No Value', 'Medicaid Termination', 'Policy Rescission', 'Requested Termination', 'Terminated - Replaced', 'Terminated Eff Date Reissue', 'Terminated Unear prm w claims') THEN CASE WHEN s.days_in_force < 90 THEN 'Withdrawn' ELSE 'Terminated' END
    WHEN n.raw_status IN ('Terminated Due to Death') THEN CASE WHEN s.days_in_force < 90 THEN 'Withdrawn' ELSE 'Terminated - Deceased' END
  END AS status
FROM norm n JOIN scope s ON s.number = n.number
WHERE s.number <> 'Unknown'
