"""Row hashing expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns.

    Spark's xxhash64 skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = "".join(f", {name}, isnull({name})" for name in columns)
    return expr(f"xxhash64({seed:d}{hash_args})")
