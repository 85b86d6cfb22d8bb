"""Deterministic samples and splits that depend only on row ids and a seed, never on row order or partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED, random_bits, uniform
from reelmill.operators.ordering import top_rows

TRAIN = "train"
VALIDATION = "validation"


def sample_fraction(
    df: DataFrame, id_column: str, fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.filter(uniform(id_column, seed=seed, purpose="sample") < fraction)


def sample_exactly(
    df: DataFrame, id_column: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` rows without replacement, or all rows if there are fewer, numbered from 1 in ``draw``."""
    return top_rows(
        df, [random_bits(id_column, seed=seed, purpose="draw"), id_column], k, "draw"
    )


def with_split(
    df: DataFrame, id_column: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset``: ``train`` with probability ``train_fraction``, otherwise ``validation``."""
    random_value = uniform(id_column, seed=seed, purpose="split")
    return df.withColumn(
        "subset", F.when(random_value < train_fraction, TRAIN).otherwise(VALIDATION)
    )


def train_and_validation(
    df: DataFrame, id_column: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets assigned by :func:`with_split`."""
    split_df = with_split(df, id_column, train_fraction, seed)
    return split_df.filter(F.col("subset") == TRAIN), split_df.filter(
        F.col("subset") == VALIDATION
    )


def with_fold(
    df: DataFrame, id_column: str, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``folds - 1`` and independent of the train/validation split."""
    return df.withColumn(
        "fold", (uniform(id_column, seed=seed, purpose="fold") * folds).cast("int")
    )
