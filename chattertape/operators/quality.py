"""Data quality checks: rule definitions, violating rows and suite-level results.

Only :func:`not_null` treats null as a violation.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A rule for one column. ``violation`` flags invalid rows; None denotes a uniqueness check."""

    name: str
    column: str
    violation: Column | None = None

    def named(self, name: str) -> "Check":
        return replace(self, name=name)

    def only_where(self, condition: Column) -> "Check":
        """Restrict a row-level check to rows matching ``condition``. All other rows pass."""
        if self.violation is None:
            return self
        return replace(self, violation=condition & self.violation)


def not_null(column: str) -> Check:
    return Check(f"{column}_not_null", column, F.col(column).isNull())


def unique(column: str) -> Check:
    """Require unique values. Each duplicated value is one failure, however often it occurs."""
    return Check(f"{column}_unique", column)


def between(column: str, low: float, high: float | None = None) -> Check:
    """Require values to be in an inclusive range. The upper bound is optional."""
    value = F.col(column)
    out_of_range = value < low if high is None else ~value.between(low, high)
    return Check(f"{column}_in_range", column, out_of_range)


def has_type(column: str, type_name: str) -> Check:
    """Require the values of a typed column to have the SQL type ``type_name``."""
    type_mismatch = F.col(column).isNotNull() & (F.typeof(column) != type_name)
    return Check(f"{column}_is_{type_name}", column, type_mismatch)


def has_json_kind(field: str, kind: str) -> Check:
    """Require a parsed field's original JSON type to be ``kind``, e.g. ``7`` is not a string."""
    return Check(f"{field}_is_{kind}", field, F.col("kinds")[field] != kind)


def matches(column: str, pattern: str) -> Check:
    """Require the entire value to match ``pattern``, including any trailing newline."""
    return Check(
        f"{column}_format", column, ~F.col(column).rlike(rf"\A(?:{pattern})\z")
    )


def accepted(column: str, values: Sequence[str]) -> Check:
    return Check(f"{column}_accepted", column, ~F.col(column).isin(*values))


def find_violations(df: DataFrame, *checks: Check) -> DataFrame:
    """Return one row per input row and failed row-level check, with the check's ``column_name``."""
    failed_cols = F.array_compact(
        F.array(*(F.when(check.violation, check.column) for check in checks))
    )
    # Filter explicitly to allow predicate pushdown; the explode cannot be pushed into the scan.
    invalid_rows = df.filter(reduce(or_, (check.violation for check in checks)))
    return invalid_rows.withColumn("column_name", F.explode(failed_cols))


def find_duplicate_values(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the non-null values duplicated within a group, with their count in ``copies``."""
    values = df.filter(F.col(column).isNotNull()).groupBy(*group_by, column)
    return values.agg(F.count("*").alias("copies"), *extra_aggs).filter(
        F.col("copies") > 1
    )


def build_check_aggregates(checks: Sequence[Check]) -> dict[str, Column]:
    """Build ``n_rows`` and each row-level check's failure count as aggregates to observe on write."""
    flags = {
        check.name: check.violation for check in checks if check.violation is not None
    }
    return {"n_rows": F.count("*")} | {
        name: F.count_if(flag) for name, flag in flags.items()
    }


def evaluate_row_checks(
    df: DataFrame, checks: Sequence[Check], keep_cols: Sequence[str]
) -> tuple[DataFrame, list[Check]]:
    """Return ``keep_cols`` plus a flag per row-level check, and the checks rewritten to use them.

    This allows the checked columns to be dropped, except for the column of a uniqueness check.
    """
    flags = [
        check.violation.alias(check.name)
        for check in checks
        if check.violation is not None
    ]
    return df.select(*keep_cols, *flags), [
        (
            check
            if check.violation is None
            else replace(check, violation=F.col(check.name))
        )
        for check in checks
    ]


def summarize_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str] = (),
    **extra_flags: Column,
) -> DataFrame:
    """Return one row per group with ``n_rows``, a failure count per check, and ``all_passed``.

    The whole suite runs in one scan. It may include one uniqueness check, in which case rows are
    first counted per value and the other checks are carried as partial sums. Each condition in
    ``extra_flags`` is counted under its name in the same scan but does not affect ``all_passed``.
    """
    unique_checks = [check for check in checks if check.violation is None]
    counts = build_check_aggregates(checks) | {
        name: F.count_if(flag) for name, flag in extra_flags.items()
    }
    if len(unique_checks) > 1:
        raise ValueError("a suite takes at most one uniqueness check")
    if unique_checks:
        (unique_check,) = unique_checks
        per_value = df.groupBy(*group_by, F.col(unique_check.column).alias("_value"))
        df = per_value.agg(*(count.alias(name) for name, count in counts.items()))
        counts = {name: F.coalesce(F.sum(name), F.lit(0)) for name in counts}
        counts[unique_check.name] = F.count_if(
            F.col("_value").isNotNull() & (F.col("n_rows") > 1)
        )
    totals = df.groupBy(*group_by).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    pass_conditions = [F.col(check.name) == 0 for check in checks]
    return totals.withColumn("all_passed", reduce(and_, pass_conditions, F.lit(True)))


def validate(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot :func:`summarize_checks` to one row per group and check. Empty input never fails."""
    report = summarize_checks(df, checks, group_by).unpivot(
        [*group_by, "n_rows", "all_passed"],
        [check.name for check in checks],
        "check_name",
        "failures",
    )
    return report.withColumn("passed", F.col("failures") == 0)
