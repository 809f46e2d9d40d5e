"""Sampling with a per-task cost that does not grow with table size."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, key_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``key_hash``.

    ``key_hash`` is a 64-bit hash of a unique key, and ``total_rows`` is the row count of ``df``.
    A plain top-k would send ``sample_size`` rows from every partition to one task. Hashes are
    uniform, so a map-side filter first cuts the candidates to about twice ``sample_size`` in total.
    """
    threshold = min(2**64 * (2 * sample_size + 100) // max(total_rows, 1), 2**64 - 1)
    return df.filter(key_hash <= threshold - 2**63).orderBy(key_hash).limit(sample_size)
