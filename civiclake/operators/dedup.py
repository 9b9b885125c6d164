"""Deduplication, duplicate counts and top-N selection by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.columns import union_all
from civiclake.operators.joins import join_lookup


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies rank limits of up to 1000 before the shuffle, so each task shuffles at most
    ``limit`` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys compare equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def flag_duplicates(
    df: DataFrame, key: str, order_col: str, flag_col: str
) -> DataFrame:
    """Flag each row whose key also occurs with a smaller ``order_col`` value. Null keys compare equal."""
    keyed = df.withColumn("_key", F.struct(key))
    duplicate_keys = (
        keyed.groupBy("_key")
        .agg(F.min(order_col).alias("_first"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )
    is_duplicate = F.coalesce(F.col(order_col) > F.col("_first"), F.lit(False))
    flagged = join_lookup(
        keyed, duplicate_keys, ["_key"], spread_by=[order_col]
    ).withColumn(flag_col, is_duplicate)
    return flagged.drop("_key", "_first")


def duplicate_count(key: Column | str) -> Column:
    """Return an aggregate of the row count minus the distinct key count. Null keys compare equal."""
    return F.count("*") - F.count_distinct(F.struct(key))


def count_keys(keys_by_name: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Count rows and distinct keys of several single-column DataFrames in one job. Null keys compare equal."""
    keys = union_all(
        df.toDF("key").withColumn("name", F.lit(name))
        for name, df in keys_by_name.items()
    )
    counts = (
        keys.groupBy("name", "key")
        .count()
        .groupBy("name")
        .agg(F.sum("count"), F.count("*"))
    )
    return dict.fromkeys(keys_by_name, (0, 0)) | {
        name: (num_rows, num_keys) for name, num_rows, num_keys in counts.collect()
    }
