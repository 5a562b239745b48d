"""Data quality checks defined as aggregate expressions, so a table's checks share one scan."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from furrow.functions.columns import alias_columns, record, explode_records
from furrow.functions.numeric import exact_sum
from furrow.sources.tables import literal_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "check_type string, table_name string, column_name string, observed bigint, status string"


class QualityGateError(RuntimeError):
    """Raised when at least one blocking check fails."""


@dataclass(frozen=True, eq=False)
class Check:
    """A check that passes when the ``observed`` aggregate is 0, or at least ``minimum`` if set.

    ``per`` lists the grouping keys: the aggregate is computed per group and summed, and ``()``
    aggregates the whole table. If ``per`` is None, the aggregate must be a row count, so it can be
    summed over whichever grouping the other checks use.
    """

    kind: str
    column: str
    observed: Column
    minimum: int | None = None
    per: tuple[str, ...] | None = None
    on_failure: str = "FAIL"

    def passes(self, observed: Column) -> Column:
        """Return whether the observed value passes this check."""
        return observed == 0 if self.minimum is None else observed >= self.minimum


def _violation_flag(condition: Column) -> Column:
    return when(condition, 0).otherwise(1)


def is_near_100(total: Column, tolerance: float) -> Column:
    """Return whether an exact sum of shares differs from 100 by less than ``tolerance``."""
    return (total > round(100 - tolerance, 9)) & (total < round(100 + tolerance, 9))


def min_rows(minimum: int) -> Check:
    """Check that the table has at least ``minimum`` rows."""
    return Check("row_count", "*", count("*"), minimum=minimum)


def no_nulls(*columns: str) -> list[Check]:
    """Build one not-null check per column."""
    return [Check("no_nulls", name, count_if(col(name).isNull())) for name in columns]


def positive(column: str) -> Check:
    """Check that every value is greater than zero. Nulls pass."""
    return Check("positive", column, count_if(col(column) <= 0))


def in_range(column: str, low: float = 0, high: float = 100) -> Check:
    """Check that every value is within the inclusive bounds. Nulls pass."""
    return Check("range", column, count_if(~col(column).between(low, high)))


def sums_to_100(column: str, group_keys: Sequence[str], tolerance: float) -> Check:
    """Check that each group's shares sum to 100. A group with only null shares also fails."""
    violation = _violation_flag(is_near_100(exact_sum(column), tolerance))
    return Check("sums_to_100", column, violation, per=tuple(group_keys))


def subtotals(
    column: str, group_keys: Sequence[str], is_total: Column, tolerance: float = 100
) -> Check:
    """Warn if a group's total differs from its summed detail rows by more than ``tolerance``."""
    difference = F.sum(when(is_total, col(column)).otherwise(-col(column)))
    violation = when(F.abs(difference) > tolerance, 1).otherwise(0)
    return Check(
        "subtotals", column, violation, per=tuple(group_keys), on_failure="WARN"
    )


def totals_match(column: str, is_total: Column, tolerance_pct: int = 1) -> Check:
    """Warn unless total and detail rows have non-zero sums that match within ``tolerance_pct``."""
    total, detail = (
        exact_sum(when(cond, col(column))) for cond in (is_total, ~is_total)
    )
    violation = _violation_flag(
        F.abs(detail - total) * 100 < F.abs(total) * tolerance_pct
    )
    return Check("totals_match", column, violation, per=(), on_failure="WARN")


def _run_check_group(
    table: str, df: DataFrame, group_keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    checks_by_alias = {f"observed_{index}": check for index, check in enumerate(checks)}
    metrics_df = df.groupBy(*group_keys).agg(
        *alias_columns({name: c.observed for name, c in checks_by_alias.items()})
    )
    if group_keys:
        metrics_df = metrics_df.agg(
            *alias_columns({name: zeroifnull(F.sum(name)) for name in checks_by_alias})
        )
    results = (
        record(
            check_type=lit(check.kind),
            table_name=lit(table),
            column_name=lit(check.column),
            observed=col(name).cast("bigint"),
            status=when(check.passes(col(name)), "PASS").otherwise(check.on_failure),
        )
        for name, check in checks_by_alias.items()
    )
    return metrics_df.select(explode_records(results))


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
) -> DataFrame:
    """Build a lazy report with one row per check. Checks on a missing table do not pass."""
    reports = []
    for table, table_checks in checks.items():
        if table not in tables:
            failure_rows = [
                (check.kind, table, check.column, None, check.on_failure)
                for check in table_checks
            ]
            reports.append(literal_table(spark, failure_rows, REPORT_SCHEMA))
            continue
        default_keys = next(
            (check.per for check in table_checks if check.per is not None), ()
        )
        checks_by_keys: dict[tuple[str, ...], list[Check]] = {}
        for check in table_checks:
            checks_by_keys.setdefault(
                default_keys if check.per is None else check.per, []
            ).append(check)
        reports += [
            _run_check_group(table, tables[table], keys, group)
            for keys, group in checks_by_keys.items()
        ]
    return reduce(DataFrame.union, reports)


def apply_gate(report: DataFrame, enforce: bool = True) -> list[Row]:
    """Log every check result, then raise if any failed and ``enforce`` is set.

    The report has one row per check regardless of table size, so it is safe to collect. Warnings
    never raise.
    """
    results = report.collect()
    failures = []
    for result in results:
        check_name = f"{result.check_type} of {result.table_name}.{result.column_name}"
        level = logging.INFO if result.status == "PASS" else logging.WARNING
        log.log(
            level, "%s: %s, observed %s", result.status, check_name, result.observed
        )
        if result.status == "FAIL":
            failures.append(check_name)
    if failures and enforce:
        raise QualityGateError(f"Failed checks: {'; '.join(failures)}")
    return results
