"""Resumable Bronze, Silver and Gold pipeline for a single run date."""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import gold, silver
from civiclake.plans.reconciliation import reconcile
from civiclake.plans.validation import check_requests
from civiclake.policy import DEFAULT_GOLD, DEFAULT_SILVER, GoldPolicy, SilverPolicy
from civiclake.sources import folders
from civiclake.sources.exports import read_raw_offices, read_raw_requests
from civiclake.sources.scratch import materialize, create_scratch_dir
from civiclake.sources.tables import write_table

logger = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")
DEFAULT_RUN_DATE = date(2025, 7, 1)

_LINEAGE_COLUMNS = ("ingest_date", "source", "owner")


@dataclass(frozen=True)
class MedallionRun:
    """A pipeline run for one date. Each layer is written to ``<lake_dir>/<layer>/run_date=<date>``.

    A completed stage writes a receipt: a completion marker with its row counts and the receipt id of
    its upstream stage. Rerunning a stage therefore invalidates all downstream stages.
    """

    spark: SparkSession
    input_dir: str
    lake_dir: str
    run_date: date
    owner: str = "data-engineering"
    silver_policy: SilverPolicy = DEFAULT_SILVER
    gold_policy: GoldPolicy = DEFAULT_GOLD

    def folder(self, stage: str) -> str:
        return f"{self.lake_dir}/{stage}/run_date={self.run_date}"

    def receipt(self, stage: str) -> dict | None:
        """Return the stage's receipt, or None if it has not completed on the current upstream output."""
        if not folders.exists(self.spark, self._receipt_path(stage)):
            return None
        try:
            receipt = folders.read_json(self.spark, self._receipt_path(stage))
        except json.JSONDecodeError:
            return None
        return (
            receipt if receipt and receipt["input"] == self._input_id(stage) else None
        )

    def run(self, stage: str = "all") -> list[str]:
        """Run one stage unconditionally, or ``all`` incomplete stages; return the stages that ran."""
        if stage not in (*STAGES, "all"):
            raise ValueError(
                f"stage must be all or one of {', '.join(STAGES)}, not {stage!r}"
            )
        pending_stages = (
            [name for name in STAGES if not self.receipt(name)]
            if stage == "all"
            else [stage]
        )
        logger.info(
            "%s: stages to run: %s", self.run_date, ", ".join(pending_stages) or "none"
        )
        for name in pending_stages:
            self._run_stage(name)
        return pending_stages

    def read_gold(self) -> DataFrame:
        return gold.read_mart(self.spark, self.folder("gold"))

    def reconcile(self) -> DataFrame:
        """Reconcile monthly Bronze row counts against the written Silver and Gold tables."""
        requests, offices = silver.read_silver(self.spark, self.folder("silver"))
        validated = check_requests(
            read_raw_requests(self.spark, self.folder("bronze")),
            offices,
            self.silver_policy,
        )
        validation_results = materialize(
            validated.select("request_id", "created_at", "is_valid")
        )
        return reconcile(validation_results, requests, self.read_gold())

    def _receipt_path(self, stage: str) -> str:
        return f"{self.folder(stage)}/receipt.json"

    def _input_id(self, stage: str) -> str | None:
        if stage == STAGES[0]:
            return "source"
        upstream_receipt = self.receipt(STAGES[STAGES.index(stage) - 1])
        return upstream_receipt and upstream_receipt["id"]

    def _run_stage(self, stage: str) -> None:
        input_id = self._input_id(stage)
        if input_id is None:
            raise RuntimeError(
                f"the stage before {stage} has not finished for {self.run_date}"
            )
        folders.write_json(self.spark, self._receipt_path(stage), None)
        build_layer = {
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
        }[stage]
        rows_in, rows_out = build_layer()
        logger.info(
            "%s %s: %d rows in, %d rows out", self.run_date, stage, rows_in, rows_out
        )
        receipt = {
            "id": uuid.uuid4().hex,
            "input": input_id,
            "rows_in": rows_in,
            "rows_out": rows_out,
        }
        folders.write_json(self.spark, self._receipt_path(stage), receipt)

    def _copy_to_bronze(self, raw: DataFrame, table_name: str) -> tuple[int, int]:
        lineage = (
            F.lit(self.run_date.isoformat()).cast("date"),
            F.lit(f"{self.input_dir}/{table_name}"),
            F.lit(self.owner),
        )
        written = write_table(
            raw.withColumns(dict(zip(_LINEAGE_COLUMNS, lineage))),
            self.folder("bronze"),
            table_name,
        )
        counts = raw.count(), written.count()
        gold.require_equal(f"Bronze rows of {table_name}", *counts)
        return counts

    def _bronze(self) -> tuple[int, int]:
        self._copy_to_bronze(
            read_raw_offices(self.spark, self.input_dir), "raw_offices"
        )
        return self._copy_to_bronze(
            read_raw_requests(self.spark, self.input_dir), "raw_requests"
        )

    def _silver(self) -> tuple[int, int]:
        raw_requests = read_raw_requests(self.spark, self.folder("bronze")).drop(
            *_LINEAGE_COLUMNS
        )
        raw_offices = read_raw_offices(self.spark, self.folder("bronze"))
        counts = silver.publish_silver(
            raw_requests, raw_offices, self.folder("silver"), self.silver_policy
        )
        gold.require_equal(
            "Silver requests", counts.valid_requests, counts.written_requests
        )
        return counts.raw_rows, counts.written_requests

    def _gold(self) -> tuple[int, int]:
        requests, offices = silver.read_silver(self.spark, self.folder("silver"))
        rows_in = requests.count()
        gold.require_equal(
            "Silver requests", self.receipt("silver")["rows_out"], rows_in
        )
        mart = gold.publish_gold(
            requests, offices, self.folder("gold"), self.gold_policy
        )
        return rows_in, mart.count()


def _run_all_stages(spark: SparkSession, data_dir: str, run_date: date) -> MedallionRun:
    run = MedallionRun(spark, data_dir, create_scratch_dir(spark, "lake"), run_date)
    run.run()
    return run


def medallion_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run all three stages and return the written Gold table with its run date."""
    mart = _run_all_stages(spark, data_dir, run_date).read_gold()
    return mart.select(F.lit(run_date.isoformat()).cast("date").alias("run_date"), "*")


def reconcile_layers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run all three stages and return a monthly reconciliation of the written layers."""
    return _run_all_stages(spark, data_dir, run_date).reconcile()
