"""Queries whose result a DuckDB statement states, compared on the small and odd tables."""

import os

import pytest

from feedwright.plans import cases, crm, feeds, files, patching, reconciliation
from feedwright.sql import oracle_queries
from feedwright.streaming import children

from .compare import assert_same, duck

JOBS = {
    "count_master_numbers": reconciliation.count_master_numbers,
    "placeholder_policies": reconciliation.placeholder_policies,
    "normalize_placeholder_numbers": reconciliation.normalize_placeholder_numbers,
    "fold_master_status": reconciliation.fold_master_status,
    "scan_carrier_policies": reconciliation.scan_carrier_policies,
    "map_status_codes": reconciliation.map_status_codes,
    "active_accounts": crm.active_accounts,
    "classify_activities": crm.classify_activities,
    "enrich_activities": crm.enrich_activities,
    "activity_timeline": crm.activity_timeline,
    "expand_child_opportunities": crm.expand_child_opportunities,
    "number_new_accounts": crm.number_new_accounts,
    "cascade_delete_children": crm.cascade_delete_children,
    "flatten_rate_history": crm.flatten_rate_history,
    "daily_exchange_rates": crm.daily_exchange_rates,
    "maintain_child_opportunities": children.maintain_child_opportunities,
    "case_queue_constants": cases.case_queue_constants,
    "read_fixed_width_feed": feeds.read_fixed_width_feed,
    "format_member_numbers": feeds.format_member_numbers,
    "normalize_fixed_width_feed": feeds.normalize_fixed_width_feed,
    "list_feed_files": files.list_feed_files,
    "rank_feed_files": files.rank_feed_files,
    "nth_newest_feed_file": files.nth_newest_feed_file,
    "pending_feed_files": files.pending_feed_files,
    "late_feed_files": files.late_feed_files,
    "feed_lag_by_agency": files.feed_lag_by_agency,
    "search_feed_files": files.search_feed_files,
    "read_headerless_feed": feeds.read_headerless_feed,
    "normalize_headerless_feed": feeds.normalize_headerless_feed,
    "read_delimited_feed": feeds.read_delimited_feed,
    "normalize_delimited_feed": feeds.normalize_delimited_feed,
    "drop_excluded_products": feeds.drop_excluded_products,
    "map_status_reasons": reconciliation.map_status_reasons,
    "map_status_term_dates": reconciliation.map_status_term_dates,
    "read_xml_policies": feeds.read_xml_policies,
    "read_xml_parties": feeds.read_xml_parties,
    "resolve_policy_party": feeds.resolve_policy_party,
    "normalize_xml_feed": feeds.normalize_xml_feed,
    "split_incomplete_xml_policies": feeds.split_incomplete_xml_policies,
    "select_product_class": feeds.select_product_class,
    "last_issue_date_per_number": feeds.last_issue_date_per_number,
    "describe_policy_text": feeds.describe_policy_text,
    "map_status_words": reconciliation.map_status_words,
    "drop_rows_missing_required": feeds.drop_rows_missing_required,
    "normalize_last_names": feeds.normalize_last_names,
    "map_coverage_class": feeds.map_coverage_class,
    "match_exact_number": reconciliation.match_exact_number,
    "keep_singleton_numbers": reconciliation.keep_singleton_numbers,
    "residual_feed_rows": reconciliation.residual_feed_rows,
    "match_composite_key": reconciliation.match_composite_key,
    "ambiguous_number_candidates": reconciliation.ambiguous_number_candidates,
    "detect_status_changes": reconciliation.detect_status_changes,
    "exclude_replaced_policies": reconciliation.exclude_replaced_policies,
    "first_change_per_policy": reconciliation.first_change_per_policy,
    "match_prefix_stripped": reconciliation.match_prefix_stripped,
    "reconcile_headerless_feed": reconciliation.reconcile_headerless_feed,
    "reconcile_delimited_feed": reconciliation.reconcile_delimited_feed,
    "reconcile_xml_feed": reconciliation.reconcile_xml_feed,
    "reconcile_fixed_width_feed": reconciliation.reconcile_fixed_width_feed,
    "conflicting_feed_statuses": reconciliation.conflicting_feed_statuses,
    "settled_ambiguous_policies": reconciliation.settled_ambiguous_policies,
    "unmatched_feed_rows": cases.unmatched_feed_rows,
    "suppress_known_numbers": cases.suppress_known_numbers,
    "suppress_existing_cases": cases.suppress_existing_cases,
    "parse_feed_dates": feeds.parse_feed_dates,
    "match_incomplete_xml": cases.match_incomplete_xml,
    "guard_pending_changes": patching.guard_pending_changes,
    "rejected_feed_rows": reconciliation.rejected_feed_rows,
    "except_matched_rows": cases.except_matched_rows,
    "build_policy_patches": patching.build_policy_patches,
    "open_cases_for_incomplete_xml": cases.open_cases_for_incomplete_xml,
}

STATEMENTS = oracle_queries()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    assert_same(df, duck(data_dir), STATEMENTS[name])
