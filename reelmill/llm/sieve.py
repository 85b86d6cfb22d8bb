"""Join a wide table to a narrow lookup table, using a Bloom filter to avoid shuffling most unmatched rows.

When the lookup table is too large to broadcast, a plain join shuffles the whole corpus even though most rows have no
match. Instead, the lookup ids are hashed into a bounded-size bitmap, and only rows whose bit is set are shuffled for
the exact join. A saturated bitmap yields more false positives but does not change the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill import workspace

# Bits per lookup id, giving a false positive rate of about 6%.
BITS_PER_ID = 16
# Maximum number of Spark bitmap buckets to broadcast (64 MB in total).
MAX_BUCKETS = 16_384
_BUCKET_BITS = 32_768


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``rows.join(lookup_df, on, how)``, using a Bloom filter if ``lookup_df`` is too large to broadcast.

    ``lookup_df`` must be materialized, and the first join key in ``on`` must be an integer id. ``how`` must be
    ``inner``, ``left_semi``, ``left`` or ``left_anti``. Rows with a null id are never shuffled.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(f"a {how} join can't be sieved")
    lookup_count = lookup_df.count()
    if lookup_count <= workspace.BROADCAST_ROWS:
        return rows.join(lookup_df.hint("broadcast"), list(on), how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows,
        lookup_df,
        on[0],
        min(MAX_BUCKETS, math.ceil(lookup_count * BITS_PER_ID / _BUCKET_BITS)),
    )
    joined_df = candidates_df.join(lookup_df.hint("shuffle_hash"), list(on), how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``lookup_df`` and those whose key is definitely absent."""
    key_hash = F.xxhash64(F.col(key).cast("long"))
    position_columns = {
        "_bucket": F.pmod(F.shiftright(key_hash, 32), F.lit(buckets)),
        "_bit": F.pmod(key_hash, F.lit(_BUCKET_BITS)),
    }
    # Repartition the bit positions before aggregating so that each task does not shuffle its own full-size bitmap.
    bit_positions = (
        lookup_df.withColumns(position_columns)
        .select(*position_columns)
        .repartition("_bucket")
    )
    bitmap = bit_positions.groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )
    probe_df = rows.withColumns(position_columns).join(
        bitmap.hint("broadcast"), "_bucket", "left"
    )
    byte_expr = "int(conv(hex(substr(_bits, int(_bit DIV 8) + 1, 1)), 16, 10))"
    might_match = F.col(key).isNotNull() & F.expr(
        f"getbit({byte_expr}, int(_bit % 8)) <=> 1"
    )
    return probe_df.filter(might_match).select(rows.columns), probe_df.filter(
        ~might_match
    ).select(rows.columns)
