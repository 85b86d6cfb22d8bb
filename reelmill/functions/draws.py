"""Deterministic pseudorandom values derived from a row's key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345


def random_bits(*key_columns: str, seed: int, purpose: str) -> Column:
    """Return 64 pseudorandom bits per key.

    Unlike ``rand``, the result is stable across task retries and file layouts. Different seeds or purposes
    give independent values, so a sample and a split that share a seed don't select the same rows.
    """
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key_columns)


def uniform(*key_columns: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed value in [0, 1) per key."""
    return F.shiftrightunsigned(
        random_bits(*key_columns, seed=seed, purpose=purpose), 11
    ) / float(2**53)
