"""Geographic reports: place hierarchy rollups, hotspots and duplicate incident reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.geo import has_valid_coordinates, grid_cell
from civiclake.inputs import load_normalized
from civiclake.operators.components import with_component
from civiclake.operators.joins import join_lookup
from civiclake.operators.proximity import count_earlier_neighbours
from civiclake.plans.measures import (
    breaches_sla,
    measure_columns,
    merge_partial_aggregates,
    pre_aggregate_measures,
)
from civiclake.sources.scratch import materialize
from civiclake.vocabulary import LOCATION_FIELDS, UNKNOWN

PLACE_LEVELS = ("country", *LOCATION_FIELDS)

CELLS_PER_DEGREE = 128
# A cell is dense if its request count is at least this multiple of the mean over non-empty cells.
DENSITY_FACTOR = 2
# (north, east) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

SAME_INCIDENT_METRES = 100.0
SAME_INCIDENT_DAYS = 2


def _explode_place_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Emit each row once per ``place_level``, setting finer location fields to the empty string."""
    level = F.col("place_level")
    location_cols = {
        field: F.when(level.isin(*PLACE_LEVELS[:depth]), "").otherwise(F.col(field))
        for depth, field in enumerate(LOCATION_FIELDS, start=1)
    }
    return df.withColumn("place_level", F.explode(F.lit(list(levels)))).withColumns(
        location_cols
    )


def roll_up_places(requests: DataFrame) -> DataFrame:
    """Compute all measures at district, province, department and country level."""
    partial_aggregates = _explode_place_levels(
        pre_aggregate_measures(requests, LOCATION_FIELDS), PLACE_LEVELS
    )
    return merge_partial_aggregates(
        partial_aggregates, ["place_level", *LOCATION_FIELDS]
    )


def rank_places(requests: DataFrame) -> DataFrame:
    """Rank each level's places by volume, overall and within their parent.

    The windows run over one row per distinct volume, so a partition holds O(sqrt(n)) rows for
    n requests, regardless of the cardinality of the free-text place names.
    """
    count_cols = ("total_requests", "sla_breach_count")
    districts = requests.groupBy(*LOCATION_FIELDS).agg(*measure_columns(*count_cols))
    parent = F.struct(
        *(
            F.when(F.col("place_level") != field, F.col(field)).alias(field)
            for field in LOCATION_FIELDS
        )
    )
    places = materialize(
        _explode_place_levels(districts, LOCATION_FIELDS)
        .groupBy("place_level", *LOCATION_FIELDS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("parent", parent)
    )
    volume = F.col("total_requests")
    level_window = Window.partitionBy("place_level")
    parent_window = Window.partitionBy("place_level", "parent")
    overall_ranks = (
        places.groupBy("place_level", volume)
        .count()
        .withColumns(
            {
                "request_share": volume
                / F.sum(volume * F.col("count")).over(level_window),
                "overall_rank": F.dense_rank().over(
                    level_window.orderBy(volume.desc())
                ),
            }
        )
    )
    sibling_ranks = places.select("place_level", "parent", volume).distinct()
    sibling_ranks = sibling_ranks.withColumn(
        "rank_in_parent", F.dense_rank().over(parent_window.orderBy(volume.desc()))
    )
    ranked_places = join_lookup(
        places, overall_ranks, ["place_level", "total_requests"], LOCATION_FIELDS
    )
    return join_lookup(
        ranked_places,
        sibling_ranks,
        ["place_level", "parent", "total_requests"],
        LOCATION_FIELDS,
    ).select(
        *("place_level", *LOCATION_FIELDS, "total_requests", "request_share"),
        (F.col("sla_breach_count") / volume).alias("sla_breach_rate"),
        *("overall_rank", "rank_in_parent"),
    )


def find_hotspots(
    requests: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    density_factor: float = DENSITY_FACTOR,
) -> DataFrame:
    """Cluster adjacent dense grid cells into areas, each identified by its south-western cell."""
    request_count = F.col("request_count")
    cells = materialize(
        requests.filter(has_valid_coordinates())
        .groupBy(grid_cell(cells_per_degree).alias("cell"))
        .agg(
            F.count("*").alias("request_count"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
            F.count_if(breaches_sla()).alias("sla_breach_count"),
        )
    )
    dense_cells = cells.filter(
        request_count >= cells.agg(F.avg(request_count) * density_factor).scalar()
    )
    cell = F.col("cell")
    neighbours = (
        F.struct((cell.cell_y + dy).alias("cell_y"), (cell.cell_x + dx).alias("cell_x"))
        for dy, dx in NEIGHBOUR_OFFSETS
    )
    candidate_edges = dense_cells.select(
        cell.alias("origin"), F.explode(F.array(*neighbours)).alias("cell")
    )
    return (
        with_component(
            dense_cells,
            "cell",
            candidate_edges.join(dense_cells, "cell", "left_semi"),
            "area",
        )
        .groupBy("area.cell_y", "area.cell_x")
        .agg(
            F.count("*").alias("cell_count"),
            F.sum(request_count).alias("request_count"),
            (F.sum("latitudes") / F.sum(request_count)).alias("center_latitude"),
            (F.sum("longitudes") / F.sum(request_count)).alias("center_longitude"),
            F.sum("sla_breach_count").alias("sla_breach_count"),
        )
    )


def find_repeated_reports(
    requests: DataFrame,
    radius_metres: float = SAME_INCIDENT_METRES,
    lookback_days: int = SAME_INCIDENT_DAYS,
) -> DataFrame:
    """Return requests that match earlier nearby requests in the same subcategory, with the earliest match."""
    is_eligible = (
        has_valid_coordinates()
        & F.isnotnull("created_at")
        & (F.col("subcategory") != UNKNOWN)
    )
    events = requests.filter(is_eligible).select(
        F.col("request_id").alias("id"),
        # Subcategories can be long free text, so hash them to reduce shuffle size in every join.
        F.unhex(F.md5("subcategory")).alias("topic"),
        F.unix_date("created_at").alias("day"),
        "latitude",
        "longitude",
    )
    return count_earlier_neighbours(
        events, radius_metres, lookback_days
    ).withColumnsRenamed(
        {
            "id": "request_id",
            "neighbours": "match_count",
            "earliest_id": "original_request_id",
        }
    )


def place_rollup_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all measures at every place level, with exact quantiles."""
    return roll_up_places(load_normalized(spark, data_dir))


def geo_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments, provinces and districts by request volume."""
    return rank_places(load_normalized(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contiguous areas with unusually high request density."""
    return find_hotspots(load_normalized(spark, data_dir))


def nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate reports of an incident, within 100 metres and two days."""
    return find_repeated_reports(load_normalized(spark, data_dir))
