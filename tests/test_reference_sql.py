"""Every query that has reference SQL returns exactly the SQL's rows, on sf0.01 and on the odd tables."""

import importlib

import pytest

from oracle import assert_same_rows


FEED_CASES = ["rejected_updates", "late_updates", "catalog_upsert", "upsert_summary", "updated_reconciliation", "title_history"]


@pytest.mark.parametrize("name", FEED_CASES)
def test_feed_matches_reference_sql(spark, tables, name):
    mod = importlib.import_module("starkit.plans.feed")
    assert_same_rows(getattr(mod, name)(spark, tables), getattr(mod, f"{name.upper()}_SQL"), tables)


CHECK_CASES = [
    "check_row_count", "check_primary_key", "check_fk_type", "check_fk_rating", "check_fk_date",
    "check_null_date_key", "check_bridge_orphans", "check_case_variants", "case_variant_examples",
    "case_variant_groups", "validation_report", "validation_verdict", "landing_check",
]


@pytest.mark.parametrize("name", CHECK_CASES)
def test_checks_match_reference_sql(spark, tables, name):
    mod = importlib.import_module("starkit.plans.checks")
    assert_same_rows(getattr(mod, name)(spark, tables), getattr(mod, f"{name.upper()}_SQL"), tables)
