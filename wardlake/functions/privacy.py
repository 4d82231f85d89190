"""Expressions for pseudonymizing identifiers and bucketing numeric values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, sha2

from wardlake.functions import ColumnOrName, as_column


def pseudonymize(column: ColumnOrName, salt: str | None = None) -> Column:
    """Return the lowercase hex SHA-256 digest of the salt followed by the value, preserving nulls.

    Tokens are deterministic, so masked tables can still be joined. Without a secret salt, anyone
    who can enumerate the IDs can recover them from their tokens.
    """
    text = as_column(column).cast("string")
    return sha2(concat(lit(salt), text) if salt else text, 256)


def bucketize(column: ColumnOrName, width: int = 5) -> Column:
    """Bucket values into integer ranges of size `width` (47 becomes '45-49'), preserving nulls."""
    lower_bound = floor(as_column(column) / width) * width
    return concat(
        lower_bound.cast("string"), lit("-"), (lower_bound + (width - 1)).cast("string")
    )
