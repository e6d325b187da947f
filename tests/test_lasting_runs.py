"""Runs that share a lasting folder continue each other.  All rows are made up for the tests."""

import pytest

from feedwright.config import STATE_CONF
from feedwright.plans import cases, patching


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set(STATE_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(STATE_CONF)


def test_opened_cases_are_appended_and_not_opened_again(spark, small_dir, state):
    given = spark.read.parquet(f"{small_dir}/cases.parquet").count()
    opened = cases.open_cases_for_unmatched(spark, small_dir).select("record_type_id", "number").distinct().count()
    assert opened and spark.read.parquet(f"{state}/cases/cases").count() == given + opened
    assert cases.open_cases_for_unmatched(spark, small_dir).count() == 0


def test_staged_feeds_keep_all_normalized_columns(spark, small_dir):
    from feedwright.plans import feeds

    staged = {r["carrier"]: r["rows"] for r in patching.stage_feed_snapshot(spark, small_dir).collect()}
    assert sorted(staged.values()) == sorted(
        n for f in (feeds.normalize_headerless_feed, feeds.normalize_delimited_feed, feeds.normalize_xml_feed,
                    feeds.normalize_fixed_width_feed) if (n := f(spark, small_dir).count()))
