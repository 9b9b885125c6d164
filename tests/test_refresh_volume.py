"""Tests for the shuffle volume of an incremental Gold refresh. All requests are synthetic."""

from pyspark.sql import functions as F

from civiclake.inputs import load_offices
from civiclake.jobs import gold
from civiclake.jobs.history import open_store, upsert
from civiclake.session import MAX_BROADCAST_BYTES
from civiclake.sources.tables import read_silver_requests
from tests.events import watching
from tests.support import records
from tests.tables import OFFICES, make_silver_request, write_tables


def test_refresh_does_not_shuffle_or_recompute_unaffected_groups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.setting, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        make_silver_request(number, district=f"d{number % 200}")
        for number in range(6000)
    ]
    input_dir = write_tables(tmp_path / "in", stored_requests=rows, raw_offices=OFFICES)
    gold_dir = str(tmp_path / "gold")
    stored_df = read_silver_requests(session, input_dir)
    offices_df = load_offices(session, input_dir)
    gold.publish_gold(stored_df, offices_df, gold_dir)
    store = open_store(stored_df, str(tmp_path / "store"))
    upsert(
        store,
        stored_df.filter("request_id = 'REQ-0007'").withColumn(
            "cost_soles", F.lit(1.0)
        ),
    )

    with watching(session, tmp_path / "events") as activity:
        mart_rows = records(
            gold.refresh_gold(
                store, offices_df.withColumn("office_name", F.lit("renamed")), gold_dir
            )
        )
    assert len(mart_rows) == 400
    assert [
        row["district"] for row in mart_rows if row["office_name"] == "renamed"
    ] == ["d7", "d7"]
    assert activity.shuffled_rows < len(rows)
