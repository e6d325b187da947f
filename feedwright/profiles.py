"""Feed profiles: the settings that make one reconciliation fit each carrier.

All four carriers are reconciled by the same plan
(:func:`feedwright.operators.reconcile.reconcile`); a profile holds what
differs between them — which rule table maps statuses, whether shared
master numbers are guarded, which feed rows go on to composite-key
matching, and which feed dates the patches carry.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column

from .functions import rules


@dataclass(frozen=True)
class FeedProfile:
    name: str
    # Name of the parent carrier whose writing companies the master scope covers.
    parent_name: str
    # Carrier label written into the canonical feed and its match keys.
    carrier: str
    status_rule: Callable[[Column, Column], Column]
    # Numbers shared by several master policies never match by number.
    guard_shared_numbers: bool = False
    # Which unmatched rows go on to composite-key matching:
    # "singleton" (number occurs once), "distinct" (one per distinct row).
    residual: str = "singleton"
    # Retry unmatched numbers without their first three characters.
    prefix_tier: bool = False
    # Drop Replaced policies from the scope before matching, not after.
    replaced_before_matching: bool = False
    # Remove shared-number policies already holding the right status.
    remove_settled: bool = False
    # Master status aliases used when comparing statuses.
    aliases: dict = field(default_factory=dict)
    # Feed date carried by the patch for each status, None meaning the run date.
    approval_from: str | None = None
    withdrawn_from: str | None = None
    termination_from: str | None = None
    # Column holding the row position within its file.
    row_col: str = "line_no"


HEADERLESS = FeedProfile(
    name="headerless",
    parent_name="Aldermoor Health",
    carrier="Aldermoor",
    status_rule=rules.status_from_reason,
    approval_from="issued_date",
    termination_from="term_date",
)

DELIMITED = FeedProfile(
    name="delimited",
    parent_name="Brightwell Benefits",
    carrier="Brightwell",
    status_rule=rules.status_from_term_date,
    guard_shared_numbers=True,
    aliases=dict(rules.DECEASED_ALIASES),
    withdrawn_from="term_date",
    termination_from="term_date",
)

XML = FeedProfile(
    name="xml",
    parent_name="Cobalt Mutual",
    carrier="Cobalt Mutual",
    status_rule=rules.status_from_word,
    prefix_tier=True,
    replaced_before_matching=True,
    approval_from="issued_date",
    row_col="element_no",
)

FIXED_WIDTH = FeedProfile(
    name="fixed_width",
    parent_name="Dunmore Assurance",
    carrier="Dunmore",
    status_rule=rules.status_from_code,
    guard_shared_numbers=True,
    residual="distinct",
    remove_settled=True,
    aliases=dict(rules.DECEASED_ALIASES),
)

PROFILES = {p.name: p for p in (HEADERLESS, DELIMITED, XML, FIXED_WIDTH)}
PROFILE_ORDER = ["headerless", "delimited", "xml", "fixed_width"]
