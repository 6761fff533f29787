"""Bounded sampling for model training."""

from pyspark.sql import Column, DataFrame

# On average, the pre-filter passes this multiple of the requested rows, plus a fixed margin.
OVERSAMPLING = 2
OVERSAMPLING_EXTRA_ROWS = 100


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest values of `hash_col`, a 64-bit hash.

    Rows are pre-filtered by a hash threshold. Otherwise every task would send `max_rows` rows to
    the single task that applies the global limit.
    """
    fraction = (OVERSAMPLING * max_rows + OVERSAMPLING_EXTRA_ROWS) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )
