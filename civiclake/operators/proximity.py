"""Count each event's earlier spatiotemporal neighbours without enumerating event pairs.

Events with the same topic, day and position are grouped into a site, and each site probes the
surrounding grid cells. A sparse cell is matched site by site. A dense cell is matched as one bounding
box, which is counted in full if entirely in range, pruned if entirely out of range, and otherwise
subdivided. Co-located events therefore cost no more than a single event. Boxes entirely before or
after a site's events are aggregated immediately, so only a few rows per site are materialized.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import EARTH_RADIUS_METRES, box_in_range
from civiclake.operators.columns import union_all
from civiclake.operators.joins import join_lookup
from civiclake.operators.ordering import with_running_sum
from civiclake.operators.skew import get_split_count
from civiclake.sources.scratch import materialize_and_clean_up, materialize

SPARSE_CELL_SITES = 16
# Initial cell width in search radii, and the number of parts each side is divided into per refinement.
CELL_RADII = 4
SPLIT = 3

_POSITION = ["latitude", "longitude"]
_SITE = ["topic", "day", *_POSITION]
_CELL = ["topic", "box_day", "cell_y", "cell_x"]
_BOX = ["topic", "day", "box"]
_EVENT = ["topic", "day", "id"]
# Event count and min/max event id of a site or box.
_EVENT_STATS = ["events", "first", "last"]
# Key of a probing site, plus its own min/max event id.
_PROBE = [*_SITE, "own_first", "own_last"]


def _bounding_box(south: Column, north: Column, west: Column, east: Column) -> Column:
    return F.struct(
        south.alias("south"),
        north.alias("north"),
        west.alias("west"),
        east.alias("east"),
    )


def _merge_event_stats() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _explode_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end))


def _build_initial_probes(
    sites: DataFrame, radius_deg: float, days: int, cell_size: float
) -> DataFrame:
    """Pair each site with the cells that may contain its neighbours. ``radius_deg`` is in degrees of latitude."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    lon_radius_deg = radius_deg / F.cos(F.radians(F.abs(latitude) + radius_deg))

    def explode_cells(centre: Column, margin: Column | float) -> Column:
        return _explode_range(
            F.floor((centre - margin) / cell_size),
            F.floor((centre + margin) / cell_size),
        )

    return (
        sites.select(
            *_SITE, F.col("first").alias("own_first"), F.col("last").alias("own_last")
        )
        .withColumn("box_day", _explode_range(F.col("day") - days, F.col("day")))
        .withColumn("cell_y", explode_cells(latitude, radius_deg))
        .withColumn("cell_x", explode_cells(longitude, lon_radius_deg))
    )


def _refine_probes(unresolved: DataFrame, cell_size: float) -> DataFrame:
    """Build probes for the smaller cells covering each box that is only partially in range."""
    box = F.col("box")
    # The input is small but has a high fan-out, so size-based partitioning would create too few tasks.
    repartitioned = unresolved.repartition(
        get_split_count(unresolved.sparkSession), *_POSITION
    )
    return (
        repartitioned.withColumn(
            "cell_y",
            _explode_range(
                F.floor(box.south / cell_size), F.floor(box.north / cell_size)
            ),
        )
        .withColumn(
            "cell_x",
            _explode_range(
                F.floor(box.west / cell_size), F.floor(box.east / cell_size)
            ),
        )
        .select(*_PROBE, "box_day", "cell_y", "cell_x", box.alias("within"))
    )


def _assign_cells(
    sites: DataFrame, cell_keys: list[str], cell_size: float, sparse_sites: int
) -> DataFrame:
    """Assign each site a grid cell and a box: the cell's bounding box if dense, otherwise the site's own point."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    gridded = sites.withColumns(
        {
            "box_day": F.col("day"),
            "cell_y": F.floor(latitude / cell_size),
            "cell_x": F.floor(longitude / cell_size),
        }
    )
    bounds = _bounding_box(
        F.min(latitude), F.max(latitude), F.min(longitude), F.max(longitude)
    )
    cell_bounds = gridded.groupBy(*cell_keys).agg(
        F.when(F.count("*") > sparse_sites, bounds).alias("crowd")
    )
    joined = join_lookup(
        gridded,
        cell_bounds.filter(F.isnotnull("crowd")),
        cell_keys,
        spread_by=_POSITION,
    )
    point_box = _bounding_box(latitude, latitude, longitude, longitude)
    return materialize(joined.withColumn("box", F.coalesce("crowd", point_box)))


def _aggregate_resolved_boxes(matches: DataFrame) -> DataFrame:
    """Aggregate each site's in-range boxes that fall entirely before its events, and those entirely after."""
    all_before = (F.col("box_day") < F.col("day")) | (
        F.col("last") < F.col("own_first")
    )
    is_resolved = F.col("in_range") & (
        all_before | (F.col("first") > F.col("own_last"))
    )
    groups = matches.groupBy(
        *_PROBE,
        "box_day",
        "in_range",
        F.when(~is_resolved, F.col("box")).alias("box"),
        all_before
    )
    return groups.agg(*_merge_event_stats()).select(
        *_PROBE, "box_day", "box", *_EVENT_STATS, "in_range"
    )


def _find_covering_boxes(
    sites: DataFrame, metres: float, days: int, sparse_sites: int
) -> tuple[DataFrame, DataFrame]:
    """Return the disjoint boxes that exactly cover each site's neighbours, and each box's member sites."""
    # Pad the radius so that rounding cannot exclude a cell at the edge of the range.
    radius_deg = math.degrees(metres / EARTH_RADIUS_METRES) * 1.001
    cell_size = CELL_RADII * radius_deg
    cell_keys = _CELL
    probes = _build_initial_probes(sites, radius_deg, days, cell_size)
    partly_in_range, fully_in_range = box_in_range(
        F.col("latitude"), F.col("longitude"), F.col("box"), metres
    )
    covering_boxes, members = [], []
    while True:
        gridded = _assign_cells(sites, cell_keys, cell_size, sparse_sites)
        boxes = gridded.groupBy(*cell_keys, "box").agg(*_merge_event_stats())
        matches = join_lookup(
            probes, boxes, cell_keys, spread_by=_POSITION, how="inner"
        ).filter(partly_in_range)
        matches = materialize(
            _aggregate_resolved_boxes(matches.withColumn("in_range", fully_in_range))
        )
        covering_boxes.append(matches.filter("in_range").drop("in_range"))
        members.append(gridded.select(*_SITE, "box"))
        unresolved = matches.filter(~F.col("in_range"))
        if unresolved.isEmpty():
            return union_all(covering_boxes), union_all(members)
        cell_size = cell_size / SPLIT
        cell_keys = [*_CELL, "within"]
        probes = _refine_probes(unresolved, cell_size)
        sites = gridded.filter(F.isnotnull("crowd")).select(
            *_SITE, *_EVENT_STATS, F.col("crowd").alias("within")
        )


def _count_earlier_same_day(
    events: DataFrame, covering_boxes: DataFrame, members: DataFrame
) -> DataFrame:
    """For each event and same-day box, count the box's events that have a smaller id."""

    def join_events(boxes: DataFrame) -> DataFrame:
        return join_lookup(events, boxes, _SITE, spread_by=["id"], how="inner")

    same_day = covering_boxes.filter(F.col("box_day") == F.col("day"))
    all_before = F.col("last") < F.col("id")
    some_before = F.col("first") < F.col("id")

    # An event inside a box's id range is ranked by sorting it among the box's events with zero weight.
    multi_event_boxes = same_day.filter((F.col("events") > 1) & F.isnotnull("box"))
    probes = (
        join_events(multi_event_boxes)
        .filter(some_before & ~all_before)
        .select(*_BOX, "id", F.lit(0).alias("weight"))
    )
    box_sites = join_lookup(
        members,
        multi_event_boxes.select(*_BOX).distinct(),
        _BOX,
        _POSITION,
        "left_semi",
    ).distinct()
    box_events = join_events(box_sites).select(*_BOX, "id", F.lit(1).alias("weight"))
    combined = materialize(probes.unionByName(box_events))
    ranked = with_running_sum(combined, _BOX, ["id", "weight"], "weight")
    partial_counts = ranked.filter(F.col("weight") == 0).select(
        *_EVENT, F.col("sum_before").alias("events")
    )
    return (
        join_events(same_day)
        .filter(all_before)
        .select(*_EVENT, "events")
        .unionByName(partial_counts)
    )


def _count_neighbours(
    events: DataFrame, metres: float, days: int, sparse_sites: int
) -> DataFrame:
    # Replace ids with their rank within each topic and day, since only numeric ids can be aggregated without a sort.
    ranked = with_running_sum(
        materialize(events).withColumn("one", F.lit(1)), ["topic", "day"], ["id"], "one"
    )
    indexed = materialize(
        ranked.select(
            *_SITE, F.col("id").alias("name"), F.col("sum_before").alias("id")
        )
    )
    events = indexed.drop("name")
    sites = events.groupBy(*_SITE).agg(
        F.count("*").alias("events"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
    )
    covering_boxes, members = _find_covering_boxes(
        materialize(sites), metres, days, sparse_sites
    )
    site_stats = (
        covering_boxes.groupBy(*_SITE)
        .agg(
            F.sum("events").alias("in_reach"),
            F.sum(F.when(F.col("box_day") < F.col("day"), F.col("events"))).alias(
                "earlier_days"
            ),
            F.min(F.struct("box_day", "first")).alias("earliest"),
        )
        .filter(F.col("in_reach") > 1)
    )
    same_day = _count_earlier_same_day(events, covering_boxes, members).groupBy(*_EVENT)
    neighbour_counts = materialize(
        join_lookup(indexed, site_stats, _SITE, spread_by=["id"], how="inner")
        .join(same_day.agg(F.sum("events").alias("same_day")), _EVENT, "left")
        .fillna(0, ["earlier_days", "same_day"])
        .select(
            "topic",
            "day",
            "name",
            "earliest",
            (F.col("earlier_days") + F.col("same_day")).alias("neighbours"),
        )
        .filter(F.col("neighbours") > 0)
    )
    earliest_key = F.struct(
        F.col("day").alias("box_day"), F.col("id").alias("first")
    ).alias("earliest")
    id_lookup = indexed.select(
        "topic", earliest_key, F.col("name").alias("earliest_id")
    )
    days_apart = (F.col("day") - F.col("earliest.box_day")).alias("days_apart")
    joined = join_lookup(
        neighbour_counts, id_lookup, ["topic", "earliest"], spread_by=["name"]
    )
    return joined.select(
        F.col("name").alias("id"), "neighbours", "earliest_id", days_apart
    )


def count_earlier_neighbours(
    events: DataFrame, metres: float, days: int, sparse_sites: int = SPARSE_CELL_SITES
) -> DataFrame:
    """For each event, count the earlier events of the same topic within ``metres`` and ``days``.

    ``events`` must have a unique ``id``, a ``topic``, an integer ``day``, ``latitude`` and ``longitude``,
    all non-null, with positions away from the poles and the date line. Events are ordered by day, then id.
    Only events with at least one such neighbour are returned, with the count (``neighbours``), the
    earliest neighbour's id (``earliest_id``) and the days since that neighbour (``days_apart``).
    """
    return materialize_and_clean_up(
        events.sparkSession,
        lambda: _count_neighbours(events, metres, days, sparse_sites),
    )
