"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.sources.scratch import materialize


def fill_calendar(
    counts: DataFrame, keys: Sequence[str], date_col: str, unit: str
) -> DataFrame:
    """Fill gaps so that every group has a row for each ``DAY`` or ``MONTH`` in the table's date range.

    ``counts`` must have one row per group and period. Its other columns are set to 0 in the added rows.
    """
    counts = materialize(counts)
    date_range = counts.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    periods = F.sequence("span.first", "span.last", F.expr(f"INTERVAL 1 {unit}"))
    groups = counts.select(*keys).distinct().withColumn("span", date_range)
    date_spine = groups.select(*keys, F.explode(periods).alias(date_col))
    return date_spine.join(counts, [*keys, date_col], "left").fillna(0)
