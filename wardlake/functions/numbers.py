"""Guards for null and non-finite values, since a single NaN would propagate through a sum."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from wardlake.functions import ColumnOrName, as_column


def is_finite(column: ColumnOrName) -> Column:
    """Return false for null, NaN and infinity, using a range check to allow predicate pushdown."""
    value = as_column(column)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
