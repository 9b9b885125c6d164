"""Helpers for transforming multiple columns and unpivoting columns into rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import null_if_token, trimmed
from civiclake.vocabulary import NULL_TOKENS

Projection = dict[str, Column]


def build_projection(
    names: Iterable[str], transform: Callable[[Column], Column]
) -> Projection:
    return {name: transform(F.col(name)) for name in names}


def apply_projections(df: DataFrame, *projections: Projection) -> DataFrame:
    """Add or replace columns one projection at a time, so an input referenced twice is computed once.

    Building a column expression takes several JVM calls, which adds up to seconds for a wide table.
    Projections are not bound to a DataFrame, so frequently used ones are built once and cached.
    """
    for projection in filter(None, projections):
        df = df.withColumns(projection)
    return df


def map_columns(
    df: DataFrame, names: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Apply the transforms to the named columns in order."""
    return apply_projections(
        df, *(build_projection(names, transform) for transform in transforms)
    )


@cache
def _trim_projections(
    names: tuple[str, ...], tokens: tuple[str, ...]
) -> tuple[Projection, ...]:
    return build_projection(names, trimmed), build_projection(
        names, lambda text: null_if_token(text, tokens)
    )


def trim_to_null(
    df: DataFrame, names: Iterable[str], tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Trim string columns and replace null tokens with null."""
    return apply_projections(df, *_trim_projections(tuple(names), tuple(tokens)))


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``field_value``, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(fields), "field_name", "field_value")


def aggregate_by_name(
    df: DataFrame, name_col: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per name in a single scan, even if the input is empty."""
    entries = [
        F.struct(F.lit(name).alias(name_col), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def values_to_df(
    spark: SparkSession, output_col: str, values: Column | Sequence[object]
) -> DataFrame:
    """Create a DataFrame with one row per value, e.g. for entries a report must show even without data."""
    array = values if isinstance(values, Column) else F.lit(list(values))
    return spark.range(1, numPartitions=1).select(F.explode(array).alias(output_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
