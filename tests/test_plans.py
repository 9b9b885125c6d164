"""Tests for physical plan properties that cannot be detected from results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from civiclake import catalog
from civiclake.inputs import load_offices
from civiclake.jobs.dashboard import refresh_panels
from civiclake.jobs.gold import gold_mart, publish_gold
from civiclake.jobs.silver import run_silver
from civiclake.plans.dashboard import slice_gold
from civiclake.plans.gold import build_mart
from civiclake.plans.silver import build_silver
from civiclake.sources import tables
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.scratch import materialize
from tests.events import watching
from tests.tables import make_silver_request

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    """Silver and Gold DataFrames with Spark's default codegen, and AQE off so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    offices_df = materialize(load_offices(session, small_dir))
    return {
        "silver": build_silver(read_raw_requests(session, small_dir), offices_df),
        "gold": build_mart(tables.read_silver_requests(session, small_dir), offices_df),
    }


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_layer_shuffles_requests_once_and_avoids_python_udfs(layers, explain, layer):
    plan = explain(layers[layer])
    above_first_scan, _, rest = plan.partition("FileScan")
    assert "resolution_hours" in rest.splitlines()[0]
    assert above_first_scan.count("Exchange") == 1
    assert not re.search(
        "Python|Pandas|SortMergeJoin|NestedLoop|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_generated_methods_stay_under_jit_limit(layers, explain, layer):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(layers[layer], "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("silver_documented_rules", "request_id"),
        ("duplicate_resolution_audit", "request_id"),
        ("dashboard_summary_table", "view_id"),
        ("office_audit_sample", "office_id"),
    ],
)
def test_window_group_limit_applies_before_shuffle(
    spark, small_dir, explain, name, key
):
    plan = explain(catalog.discover_reports()[name](spark, small_dir))
    assert re.search(rf"WindowGroupLimit \[{key}#.*Partial", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("monthly_rate_trend", {"created_at", "status", "resolution_hours"}),
        (
            "duration_coherence",
            {"office_id", "created_at", "closed_at", "resolution_hours"},
        ),
    ],
)
def test_shared_cleaning_steps_preserve_column_pruning(
    spark, small_dir, explain, name, needed
):
    plan = explain(catalog.discover_reports()[name](spark, small_dir), "formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == needed


def test_slice_gold_prunes_partitions_and_pushes_down_filters(
    spark, small_dir, explain
):
    plan = explain(
        slice_gold(gold_mart(spark, small_dir), year=[2023], channel=["web"]),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*\(year#\d+ = 2023\)", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(channel,web\)", plan)


def test_only_unsplittable_tables_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    single_file_df, multi_file_df = (
        materialize(spark.range(1000, numPartitions=num_files)) for num_files in (1, 2)
    )
    assert tables.repartition_if_unsplittable(multi_file_df, "id") is multi_file_df
    partition_ids_df = (
        tables.repartition_if_unsplittable(single_file_df, "id")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_silver_job_scans_raw_requests_once(spark, small_dir, tmp_path):
    with watching(spark, tmp_path / "events") as activity:
        run_silver(spark, small_dir, str(tmp_path / "silver"))
    assert sum(plan.count("/raw_requests.parquet]") for plan in activity.plans) == 1


def test_gold_shuffles_facts_once_including_eager_jobs(spark, medium_dir, tmp_path):
    requests_df = tables.read_silver_requests(spark, medium_dir)
    offices_df = materialize(load_offices(spark, medium_dir))
    with watching(spark, tmp_path / "events") as activity:
        mart_row_count = build_mart(requests_df, offices_df).toArrow().num_rows
    assert mart_row_count <= activity.shuffled_rows < 1.01 * mart_row_count


def test_single_month_view_prunes_published_gold_partitions(
    spark, frame, offices, tmp_path
):
    publish_gold(
        frame("stored_requests", [make_silver_request(1)]), offices, str(tmp_path)
    )
    views_df = frame(
        "dashboard_views",
        [{"view_id": 1, "years": [2024], "months": [3], "districts": ["centro"]}],
    )
    with watching(spark, tmp_path / "events") as activity:
        refresh_panels(str(tmp_path), views_df, str(tmp_path))
    scans = [plan for plan in activity.plans if "/service_kpis.parquet]" in plan]
    assert [
        bool(re.search(r"PushedFilters: .*EqualTo\(district,centro\)", plan))
        for plan in scans
    ] == [True] * 5
    # Only the facets query skips year/month pruning, because it also lists the other years and months.
    assert (
        sum(
            bool(
                re.search(
                    r"PartitionFilters: .*\(year#\d+ = 2024\).*\(month#\d+ = 3\)", p
                )
            )
            for p in scans
        )
        == 4
    )
