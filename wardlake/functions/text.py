"""String normalization and concatenation expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, trim, upper, when

from wardlake.functions import ColumnOrName


def normalize_text(column: ColumnOrName) -> Column:
    """Uppercase text and trim leading and trailing spaces, preserving tabs and inner spaces."""
    return upper(trim(column))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or '' if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
