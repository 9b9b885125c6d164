"""Tests comparing generic operators with brute-force results, on both small-group and skew-handling paths."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.operators import skew
from civiclake.operators.components import with_component
from civiclake.operators.decision_list import predict_labels, fit_decision_list
from civiclake.operators.dedup import flag_duplicates, duplicate_count
from civiclake.operators.joins import enrich, fits_broadcast, join_lookup
from civiclake.operators.ordering import with_previous, with_running_sum
from civiclake.operators.proximity import count_earlier_neighbours
from civiclake.operators.quantiles import aggregate_with_quantiles, find_outliers
from civiclake.operators.ridge import fit_additive_effects
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import iter_input_file_sizes
from tests.support import assert_same_rows, index_by_key, records


def generate_skewed_rows(num_rows=400):
    """Generate rows where about a third share one hot key and about a sixth have a null key."""
    rng = random.Random(1)
    return [
        {
            "position": position,
            "key": rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(40)}" for _ in range(3))]
            ),
            "value": rng.choice([None, 5.0, rng.gauss(0, 10), float(rng.randrange(9))]),
        }
        for position in range(num_rows)
    ]


def from_dicts(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def assert_quantiles_match_numpy(spark):
    rows = [*generate_skewed_rows(), {"position": -1, "key": "blank", "value": None}]
    quantiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    aggs = [F.count("*").alias("size")]
    actual = index_by_key(
        aggregate_with_quantiles(
            from_dicts(spark, rows), ["key"], "value", quantiles, aggs
        ),
        "key",
    )
    assert {key: row["size"] for key, row in actual.items()} == Counter(
        row["key"] for row in rows
    )
    for key, result in actual.items():
        values = [
            row["value"]
            for row in rows
            if row["key"] == key and row["value"] is not None
        ]
        for name, probability in quantiles.items():
            assert result[name] == (
                pytest.approx(np.quantile(values, probability)) if values else None
            )


def test_quantiles_are_exact(either_spark):
    assert_quantiles_match_numpy(either_spark)


def test_splits_thousands_of_hot_groups_in_proportion_to_size(cramped_spark):
    key = (
        F.when(F.col("id") < 2500 * 30, F.col("id") % 2500)
        .when(F.col("id") % 100 > 0, -1)
        .otherwise(-2)
    )
    df = cramped_spark.range(2500 * 30 + 1000).withColumn("key", key)
    hot_groups = skew.find_hot_groups(df, ["key"])
    split_counts = dict(hot_groups.with_pieces(df.select("key").distinct()).collect())
    assert split_counts == {**dict.fromkeys(range(2500), 2), -1: 50, -2: 1}
    medians_df = aggregate_with_quantiles(
        df.filter("key >= 0"), ["key"], "id", {"median": 0.5}
    )
    assert dict(medians_df.collect()) == {key: key + 2500 * 14.5 for key in range(2500)}


def test_outliers_exclude_boundary_values_and_zero_iqr_groups(spark):
    groups = {
        "tail": [1, 2, 3, 10],
        "flat": [5, 5, 5, 5, 100],
        "on the fence": [1, 2, 3, 4, 7],
    }
    rows = [
        {"key": key, "value": float(v)}
        for key, values in groups.items()
        for v in values
    ]
    outliers = records(
        find_outliers(from_dicts(spark, rows), ["key"], "value", ["value"])
    )
    assert [(row["key"], row["value"], row["side"]) for row in outliers] == [
        ("tail", 10.0, "high")
    ]


def test_running_sum_and_lag_match_brute_force(either_spark):
    rows = generate_skewed_rows()
    df = from_dicts(either_spark, rows)
    sums = index_by_key(
        with_running_sum(df, ["key"], ["position"], "position"), "position"
    )
    lags = index_by_key(
        with_previous(df, ["key"], ["position"], ["value"], "before"), "position"
    )
    assert len(sums) == len(lags) == len(rows)
    for position, row in enumerate(rows):
        preceding_rows = [
            other for other in rows[:position] if other["key"] == row["key"]
        ]
        group_positions = [
            other["position"] for other in rows if other["key"] == row["key"]
        ]
        assert sums[position]["sum_before"] == sum(
            other["position"] for other in preceding_rows
        )
        assert sums[position]["group_sum"] == sum(group_positions)
        assert lags[position]["before"] == (
            {"value": preceding_rows[-1]["value"]} if preceding_rows else None
        )


def test_repeated_null_keys_count_as_duplicates(either_spark):
    keys = ["a", None, "a", None, None, "b"]
    df = from_dicts(
        either_spark, [{"position": n, "key": key} for n, key in enumerate(keys)]
    )
    flagged = index_by_key(flag_duplicates(df, "key", "position", "repeat"), "position")
    assert [n for n in sorted(flagged) if flagged[n]["repeat"]] == [2, 3, 4]
    assert df.agg(duplicate_count("key")).first()[0] == 3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cramped_spark, how):
    fact_df = from_dicts(cramped_spark, generate_skewed_rows())
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("k1", "c"),
        (None, "d"),
        ("unused", "e"),
    ]
    lookup_df = from_dicts(
        cramped_spark, [{"key": key, "name": name} for key, name in lookup_rows]
    )
    assert_same_rows(
        join_lookup(fact_df, lookup_df, ["key"], ["position"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(cramped_spark):
    fact_df = from_dicts(
        cramped_spark, [{"position": n, "key": "hot"} for n in range(2000)]
    )
    joined_df = join_lookup(
        fact_df, from_dicts(cramped_spark, [{"key": "hot"}]), ["key"], ["position"]
    )
    rows_per_partition = Counter(
        joined_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert max(rows_per_partition.values()) < 2000 / 3


def test_only_tables_of_known_small_size_are_broadcast(spark, cramped_spark):
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(materialize(cramped_spark.range(10)))
    assert not fits_broadcast(spark.range(10**12))


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, capsys):
    df = materialize(
        spark.range(1000).withColumn("note", F.struct(F.repeat(F.lit("x"), 20_000)))
    )
    assert (
        sum(iter_input_file_sizes(df)) < 2**20
        and fits_broadcast(df.select("id"))
        and not fits_broadcast(df)
    )
    join_lookup(spark.range(10), df, ["id"], ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_enrich_suffixes_conflicting_columns_and_never_matches_null_keys(spark):
    fact_df = from_dicts(
        spark, [{"key": "a", "name": "fact"}, {"key": None, "name": "keyless"}]
    )
    dimension_df = from_dicts(
        spark, [{"key": "a", "name": "A"}, {"key": None, "name": "nobody"}]
    )
    actual = index_by_key(
        enrich(fact_df, dimension_df, "key", ["name"], "_office"), "name"
    )
    assert (actual["fact"]["name_office"], actual["keyless"]["name_office"]) == (
        "A",
        None,
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chain = nodes[:150]
    star = nodes[150:280]
    cycle = nodes[280:290]
    isolated = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = from_dicts(spark, [{"a": a, "b": b} for a, b in edges * 2])
    actual = index_by_key(
        with_component(spark.range(300), "id", edges_df, "root"), "id"
    )
    components = [chain, star, cycle, *([node] for node in isolated)]
    assert {n: row["root"] for n, row in actual.items()} == {
        n: min(c) for c in components for n in c
    }


def _haversine_metres(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    lon_term = math.sin(math.radians(a["longitude"] - b["longitude"]) / 2) ** 2
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def test_neighbour_counts_in_dense_cluster_match_brute_force(spark):
    rng = random.Random(3)
    events = []
    for event_id in rng.sample(range(10_000), 600):
        stddev = rng.choice([0, 0.0001, 0.001])
        coordinates = {
            "latitude": rng.gauss(-15, stddev),
            "longitude": rng.gauss(-75, stddev),
        }
        topic = rng.choice("aab")
        day = rng.choice([0, 0, 2, 3])
        events.append({"id": str(event_id), "topic": topic, "day": day, **coordinates})
    events.sort(key=lambda event: (event["day"], event["id"]))
    expected = {}
    for index, event in enumerate(events):
        neighbours = [
            other
            for other in events[:index]
            if other["topic"] == event["topic"]
            and event["day"] - other["day"] <= 2
            and _haversine_metres(event, other) <= 100
        ]
        if neighbours:
            expected[event["id"]] = (
                event["id"],
                len(neighbours),
                neighbours[0]["id"],
                event["day"] - neighbours[0]["day"],
            )
    actual_df = count_earlier_neighbours(
        from_dicts(spark, events), metres=100, days=2, sparse_sites=4
    )
    assert {
        key: tuple(row.values()) for key, row in index_by_key(actual_df, "id").items()
    } == expected


@pytest.mark.parametrize("max_direct_unknowns", [100, 0])
def test_both_ridge_solvers_match_closed_form_solution(spark, max_direct_unknowns):
    rng = random.Random(4)
    rows = [
        {"a": rng.choice("xxyz"), "b": rng.choice("xy"), "y": rng.random()}
        for _ in range(60)
    ]
    terms = sorted({(factor, row[factor]) for row in rows for factor in "ab"})
    design = np.array(
        [[row[factor] == value for factor, value in terms] for row in rows], float
    )
    target = np.array([row["y"] for row in rows])
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(5), design.T @ (target - target.mean())
    )
    effects_df = fit_additive_effects(
        from_dicts(spark, rows), ["a", "b"], "y", 2.0, max_direct_unknowns
    )
    actual = index_by_key(effects_df, "factor_name", "factor_value")
    assert [actual[term]["effect"] for term in terms] == pytest.approx(
        expected, abs=1e-10
    )


def test_decision_list_falls_back_for_rare_and_missing_contexts(spark):
    train_rows = (
        [("n", "a", "north")] * 20 + [("s", "b", "south")] * 9 + [("s", "c", "fluke")]
    )
    train_df = from_dicts(
        spark, [dict(zip(("region", "town", "label"), row)) for row in train_rows]
    )
    test_rows = [(0, "s", "b"), (1, "s", "c"), (2, "s", None), (3, "elsewhere", None)]
    test_df = from_dicts(
        spark, [dict(zip(("id", "region", "town"), row)) for row in test_rows]
    )
    contexts = [[F.col("region"), F.col("town")], [F.col("region")]]
    model = fit_decision_list(train_df, contexts, "label")
    predictions = index_by_key(
        predict_labels(test_df, model, contexts, ["id"], "guess"), "id"
    )
    assert [predictions[n]["guess"] for n in range(4)] == [
        "south",
        "south",
        "south",
        "north",
    ]
