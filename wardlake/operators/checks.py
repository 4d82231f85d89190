"""Declarative data quality checks, aggregated as a suite in one pass or evaluated per row."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    forall,
    inline,
    lit,
    struct,
)

from wardlake.functions.numbers import holds
from wardlake.functions.text import concat_matching_names


@dataclass(frozen=True)
class NotNull:
    """Check that the column is not null."""

    kind: ClassVar[str] = "not_null"
    column: str

    def violated(self) -> Column:
        """Return true for rows that fail the check and false otherwise."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between:
    """Check that values are between `low` and `high`, inclusive. Null passes and NaN fails."""

    kind: ClassVar[str] = "between"
    column: str
    low: float
    high: float

    def violated(self) -> Column:
        """Return true for rows that fail the check and false otherwise."""
        return holds(~col(self.column).between(self.low, self.high))


@dataclass(frozen=True)
class InSet:
    """Check that values are in `allowed` (case- and whitespace-sensitive). Null passes."""

    kind: ClassVar[str] = "in_set"
    column: str
    allowed: tuple[str, ...]

    def violated(self) -> Column:
        """Return true for rows that fail the check and false otherwise."""
        return holds(~col(self.column).isin(*self.allowed))


Check = NotNull | Between | InSet


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single scan and return one result row per check.

    The columns are `column_name`, `check_kind`, `rows_checked`, `violations`, the `lowest` and
    `highest` value for range checks, `passed`, and `suite_passed` for the suite as a whole.
    """

    def build_check_result(check: Check) -> Column:
        value = (col(check.column) if isinstance(check, Between) else lit(None)).cast(
            "double"
        )
        violations = count_if(check.violated())
        return struct(
            lit(check.column).alias("column_name"),
            lit(check.kind).alias("check_kind"),
            count("*").alias("rows_checked"),
            violations.alias("violations"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            (violations == 0).alias("passed"),
        )

    suite = df.agg(array(*map(build_check_result, checks)).alias("outcomes"))
    suite_passed = forall("outcomes", lambda result: result["passed"])
    return suite.select(inline("outcomes"), suite_passed.alias("suite_passed"))


def failure_count(checks: Sequence[Check]) -> Column:
    """Return the number of checks each row fails."""
    return sum((check.violated().cast("int") for check in checks), start=lit(0))


def failed_columns(checks: Sequence[Check]) -> Column:
    """Return each row's failing column names, comma-separated in the order of `checks`."""
    failures: dict[str, Column] = {}
    for check in checks:
        failures[check.column] = (
            failures.get(check.column, lit(False)) | check.violated()
        )
    return concat_matching_names(failures)
