"""Carrier rule tables: status and coverage mappings, as data.

Each table is a plain mapping turned into a literal ``map`` expression, so
Catalyst folds it into the projection; no join and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "Active"
PENDING = "Pending Carrier Approval"
DECLINED = "Declined"
WITHDRAWN = "Withdrawn"
TERMINATED = "Terminated"
DECEASED = "Terminated - Deceased"
REPLACED = "Replaced"
# Marker for rules whose result depends on days in force (see ``tenure_status``).
TENURE = "tenure"
DEATH = "death"

TENURE_THRESHOLD_DAYS = 90

# Headerless enrollment files: status-reason text to master status.
STATUS_REASONS = {
    "Active": ACTIVE,
    "Approved Pending Payment": ACTIVE,
    "Approved DB Pending Pymt": ACTIVE,
    "Approved LB/EFT pending pmt": ACTIVE,
    "Pending Underwriting": PENDING,
    "Requirements Outstanding": PENDING,
    "Underwriting Decline": DECLINED,
    "ESP Underwriting Decline": DECLINED,
    "UW Replacement Decline": DECLINED,
    "UW Deny Pre-screen Questions": DECLINED,
    "Decline MedRx": DECLINED,
    "Declined due to Milliman Intel": DECLINED,
    "Closed-No Valid GI Document": DECLINED,
    "Closed-Not Qualified for GI": DECLINED,
    "your state is not approved": DECLINED,
    "App Withdrawn": WITHDRAWN,
    "App That was not Taken": WITHDRAWN,
    "Application entered in error": WITHDRAWN,
    "Cancelled after delivery": WITHDRAWN,
    "Closed-TI Not Completed": WITHDRAWN,
    "NB/UW Closed Incomplete": WITHDRAWN,
    "Reissue": WITHDRAWN,
    "Benefit Exhausted": TENURE,
    "Closed-Wrong Application": TENURE,
    "Lapsed No Value": TENURE,
    "Medicaid Termination": TENURE,
    "Policy Rescission": TENURE,
    "Requested Termination": TENURE,
    "Terminated - Replaced": TENURE,
    "Terminated Eff Date Reissue": TENURE,
    "Terminated Unear prm w claims": TENURE,
    "Terminated Due to Death": DEATH,
}

# XML policy files: lower-cased status word to master status.
STATUS_WORDS = {
    "issued": ACTIVE,
    "pending": PENDING,
    "declined": DECLINED,
    "withdrawn": WITHDRAWN,
    "not taken": WITHDRAWN,
    "incomplete": WITHDRAWN,
    "canceled": TENURE,
    "closed": TENURE,
}

# Fixed-width status files: one-letter code (case-sensitive) to master status.
STATUS_CODES = {
    "A": ACTIVE,
    "P": PENDING,
    "E": PENDING,
    "D": DECLINED,
    "T": TENURE,
    "W": TENURE,
    "N": TENURE,
}

# Delimited member files: the open-ended termination date means the policy is active.
OPEN_TERM_DATE = "12/31/9999"

# Headerless plan descriptions to coverage class (34 plans in 5 classes).
HEADERLESS_PLANS = {
    "Medicare Supplement Plan A": "Medicare Supplement",
    "Medicare Supplement Plan B": "Medicare Supplement",
    "Medicare Supplement Plan C": "Medicare Supplement",
    "Medicare Supplement Plan D": "Medicare Supplement",
    "Medicare Supplement Plan F": "Medicare Supplement",
    "Medicare Supplement Plan G": "Medicare Supplement",
    "Medicare Supplement Plan N": "Medicare Supplement",
    "Medicare Supplement Plan High F": "Medicare Supplement",
    "Medicare Supplement Plan High G": "Medicare Supplement",
    "Medicare Supplement Base": "Medicare Supplement",
    "Medicare Supplement Copay Base": "Medicare Supplement",
    "Med Supp MN Base Copay 2010": "Medicare Supplement",
    "Med Supp MN Base Hi Ded F 2010": "Medicare Supplement",
    "MN Bae & Riders no Rx": "Medicare Supplement",
    "Recovery Care": "Medicare Supplement",
    "Cancer Only": "Cancer, Heart Attack & Stroke",
    "Cancer and Heart Attack or Stroke": "Cancer, Heart Attack & Stroke",
    "First Diagnosis Cancer Lump Sum": "Cancer, Heart Attack & Stroke",
    "Heart Attack or Stroke": "Cancer, Heart Attack & Stroke",
    "Cancer Insurance": "Cancer, Heart Attack & Stroke",
    "Heart Attack or Stroke Insurance": "Cancer, Heart Attack & Stroke",
    "Cancer Insurance with Recurrence Benefit": "Cancer, Heart Attack & Stroke",
    "Heart Attack or Stroke Insurance with Recurrence Benefit": "Cancer, Heart Attack & Stroke",
    "Dental Only 1000": "DVH",
    "Dental Only 1500": "DVH",
    "Dental Only 2000": "DVH",
    "Dental Vision Hearing 1000": "DVH",
    "Dental Vision Hearing 1500": "DVH",
    "Dental Vision Hearing 2000": "DVH",
    "Hospital Indemnity": "Hospital Indemnity",
    "HIP Flex Daily Hospital Indemnity": "Hospital Indemnity",
    "HIP Flex Hospital Admission Indemnity": "Hospital Indemnity",
    "ACC Final Exp Level": "Life (Final Expense)",
    "Final Expense Level Benefit": "Life (Final Expense)",
}

# Delimited member files: product (spaces removed when it names an HMO) to coverage class.
DELIMITED_PRODUCTS = {
    "PDP": "Rx (Part D)",
    "HMO": "Medicare Advantage",
    "PPO": "Medicare Advantage",
    "CP-HMO": "Medicare Advantage",
    "Current MES": "Medicare Supplement",
}

# Fixed-width status files: product code to coverage class.
FIXED_WIDTH_PRODUCTS = {"MS": "Medicare Supplement"}

# XML policy files: number prefix and product type that decide coverage.
XML_RX_PREFIX = "MOO"
XML_RX_COVERAGE = "Rx (Part D)"
XML_SUPPLEMENT_TYPE = "ACCIDENT AND HEALTH"
XML_SUPPLEMENT_COVERAGE = "Medicare Supplement"
XML_DENTAL_CODE = "DNTS"

# Delimited product that is never reconciled.
EXCLUDED_PRODUCT = "Current MES"

# Master status aliases, read as another value when statuses are compared.
WITHDRAWN_ALIASES = {"Withdrawn_By_Choosing": WITHDRAWN}
DECEASED_ALIASES = {DECEASED: TERMINATED}

# Every alias the profiles know, for the generic fold.
STATUS_ALIASES = {**DECEASED_ALIASES, **WITHDRAWN_ALIASES}


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(mapping: dict, key: Column) -> Column:
    """Exact lookup in a rule table; null when the key is absent or null."""
    return F.try_element_at(literal_map(mapping), key)


def tenure_status(days: Column) -> Column:
    """Under 90 days in force is ``Withdrawn``; otherwise, or unknown, ``Terminated``."""
    return F.when(days < TENURE_THRESHOLD_DAYS, F.lit(WITHDRAWN)).otherwise(F.lit(TERMINATED))


def resolve_rule(rule: Column, days: Column) -> Column:
    """Turn a rule result into a status, resolving the day-dependent markers."""
    return (
        F.when(rule == F.lit(TENURE), tenure_status(days))
        .when(
            rule == F.lit(DEATH),
            F.when(days < TENURE_THRESHOLD_DAYS, F.lit(WITHDRAWN)).otherwise(F.lit(DECEASED)),
        )
        .otherwise(rule)
    )


def status_from_reason(raw: Column, days: Column) -> Column:
    return resolve_rule(lookup(STATUS_REASONS, raw), days)


def status_from_term_date(raw: Column, days: Column) -> Column:
    return F.when(raw.eqNullSafe(F.lit(OPEN_TERM_DATE)), F.lit(ACTIVE)).otherwise(tenure_status(days))


def status_from_word(raw: Column, days: Column) -> Column:
    return resolve_rule(lookup(STATUS_WORDS, F.lower(raw)), days)


def status_from_code(raw: Column, days: Column) -> Column:
    return resolve_rule(lookup(STATUS_CODES, raw), days)


def has_status_rule(profile: str, raw: Column) -> Column:
    """Whether the raw status has an entry in the profile's rule table."""
    if profile == "headerless":
        return lookup(STATUS_REASONS, raw).isNotNull()
    if profile == "xml":
        return lookup(STATUS_WORDS, F.lower(raw)).isNotNull()
    if profile == "fixed_width":
        return lookup(STATUS_CODES, raw).isNotNull()
    return F.lit(True)


def fold_status(c: Column, aliases: dict) -> Column:
    """Read a status as the value it is compared as."""
    return F.coalesce(lookup(aliases, c), c)


def coverage_headerless(plan: Column) -> Column:
    return lookup(HEADERLESS_PLANS, plan)


def coverage_delimited(product: Column) -> Column:
    squeezed = F.when(product.contains("HMO"), F.regexp_replace(product, " ", "")).otherwise(product)
    return lookup(DELIMITED_PRODUCTS, squeezed)


def coverage_fixed_width(product: Column) -> Column:
    return lookup(FIXED_WIDTH_PRODUCTS, product)


def coverage_xml(number: Column, product_type: Column) -> Column:
    return F.when(number.startswith(XML_RX_PREFIX), F.lit(XML_RX_COVERAGE)).when(
        product_type == F.lit(XML_SUPPLEMENT_TYPE), F.lit(XML_SUPPLEMENT_COVERAGE)
    )
