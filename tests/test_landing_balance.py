"""Tests for balancing landing files across tasks. All deliveries are synthetic."""

from pyspark.sql import functions as F

from civiclake.sources import landing
from tests.tables import make_delivery


def test_large_files_are_distributed_across_partitions(
    spark, frame, tmp_path, monkeypatch
):
    texts = ["request_id\n" + "REQ-0001\n" * (500 if i < 20 else 1) for i in range(320)]
    monkeypatch.setattr(landing, "BYTES_PER_TASK", sum(map(len, texts)) // 8)
    landing.land_deliveries(
        frame("request_files", [make_delivery(*entry) for entry in enumerate(texts)]),
        str(tmp_path),
    )
    parsed_df = landing.read_deliveries(
        landing.list_deliveries(spark, str(tmp_path)), str(tmp_path)
    )
    partition_sizes = [
        count
        for _, count in parsed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20 * 500 + 300
    assert max(partition_sizes) < sum(partition_sizes) / 2
