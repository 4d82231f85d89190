"""Deterministic sampling based on a key hash rather than row position."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlake.functions import ColumnOrName

_RESOLUTION = 2**53


def deterministic_uniform(key: ColumnOrName, seed: int | str) -> Column:
    """Return a uniformly distributed value in [0, 1) that depends only on the key and seed.

    Unlike `rand`, it is unaffected by row order, file layout, new rows and task retries.
    """
    return pmod(xxhash64(lit(seed), key), lit(_RESOLUTION)) / _RESOLUTION
