"""Tests for data quality check boundaries and quality gate enforcement."""

import pytest
from pyspark.sql.functions import col

from furrow.quality import checks, gates
from tests.support import create_df

SCHEMA = "grp int, is_total boolean, v double"


def collect_check_results(spark, rows, *rules):
    report = checks.run_checks(
        spark, {"t": create_df(spark, SCHEMA, rows)}, {"t": rules}
    )
    return {row.check_type: (row.observed, row.status) for row in report.collect()}


def test_row_checks_count_violations_and_value_checks_ignore_nulls(spark):
    rows = [(1, False, v) for v in (0.0, 100.0, 100.01, -1.0, None)]
    rules = [
        checks.min_rows(5),
        *checks.no_nulls("v"),
        checks.positive("v"),
        checks.in_range("v"),
    ]
    assert collect_check_results(spark, rows, *rules) == {
        "row_count": (5, "PASS"),
        "no_nulls": (1, "FAIL"),
        "positive": (2, "FAIL"),
        "range": (2, "FAIL"),
    }


def test_sum_check_fails_at_tolerance_boundary(spark):
    groups = {1: [33.3, 33.3, 32.9], 2: [33.3, 33.3, 33.0], 3: [None], 4: [0.1] * 1005}
    rows = [
        (group, False, share) for group, shares in groups.items() for share in shares
    ]
    rules = [checks.min_rows(2000), checks.sums_to_100("v", ["grp"], 0.5)]
    assert collect_check_results(spark, rows, *rules) == {
        "row_count": (1012, "FAIL"),
        "sums_to_100": (3, "FAIL"),
    }


@pytest.mark.parametrize(
    ("total", "detail", "subtotals", "totals_match"),
    [
        (10_000, 9_901, "PASS", "PASS"),
        (10_000, 9_900, "PASS", "WARN"),
        (1_000_000, 999_899, "WARN", "PASS"),
        (0, 0, "PASS", "WARN"),
    ],
)
def test_reconciliation_checks_only_warn(spark, total, detail, subtotals, totals_match):
    is_total = col("is_total")
    rules = [
        checks.subtotals("v", ["grp"], is_total),
        checks.totals_match("v", is_total),
    ]
    results = collect_check_results(
        spark, [(1, True, total), (1, False, detail)], *rules
    )
    assert (results["subtotals"][1], results["totals_match"][1]) == (
        subtotals,
        totals_match,
    )


@pytest.mark.parametrize(
    ("gate", "count"), [(gates.silver_gate, 22), (gates.gold_gate, 26)]
)
def test_checks_do_not_pass_for_missing_tables(spark, gate, count):
    results = gate(spark, {}).collect()
    assert len(results) == count
    assert all(row.status != "PASS" and row.observed is None for row in results)


def test_gate_reports_all_failures_and_warnings_before_raising(spark, caplog):
    statuses = {"a": "FAIL", "b": "WARN", "c": "FAIL"}
    rows = [("range", "t", column, 1, status) for column, status in statuses.items()]
    report = create_df(spark, checks.REPORT_SCHEMA, rows)
    with pytest.raises(checks.QualityGateError, match=r"t\.a.*t\.c"):
        checks.apply_gate(report)
    assert "WARN: range of t.b" in caplog.text
    assert len(checks.apply_gate(report, enforce=False)) == 3
    assert len(checks.apply_gate(report.where("status = 'WARN'"))) == 1
