"""Exactly-once ingestion of delivered CSV files into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans import bronze
from civiclake.sources.batches import BatchStore
from civiclake.sources.csv_text import parse_csv_texts
from civiclake.sources.landing import land_deliveries, list_deliveries, read_deliveries
from civiclake.sources.scratch import cached, create_scratch_dir
from civiclake.sources.tables import read_table
from civiclake.sources.upserts import UpsertTable
from civiclake.vocabulary import EXTRAS_COLUMN


class BronzeTable:
    """Bronze records, quarantined records and the ledger of processed files.

    The ledger is written last and commits the batch, so a partially written batch is invisible
    to readers and is overwritten by the next load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = BatchStore(spark, f"{path}/records")
        self._quarantine = BatchStore(spark, f"{path}/quarantine")
        self._ledger = UpsertTable(spark, path, "ledger", "file_id", ["ingest_date"])

    def unseen(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries whose ``file_id`` has not been processed yet."""
        processed_files = self._ledger.held_for(
            deliveries.select("file_id"), self._ledger.batches.next_number()
        )
        return deliveries.join(processed_files, "file_id", "left_anti")

    def load(self, parsed_deliveries: DataFrame) -> None:
        """Classify parsed records, write them to Bronze or quarantine, and update the ledger."""
        batch_number = self._ledger.batches.next_number()
        with cached(
            bronze.classify_records(parsed_deliveries).drop("header")
        ) as records:
            self._records.write(bronze.loaded_records(records), batch_number)
            self._quarantine.write(
                bronze.select_overlong_records(records), batch_number
            )
            self._ledger.upsert(bronze.load_ledger(records), batch_number)

    def records(self, with_extras: bool = False) -> DataFrame:
        records = self._records.read(self._ledger.batches.numbers())
        return records if with_extras else records.drop(EXTRAS_COLUMN)

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(self._ledger.batches.numbers())

    def ledger(self) -> DataFrame:
        return self._ledger.read()

    def refused_files(self) -> DataFrame:
        rejected_files = self.ledger().filter(F.col("outcome") == "refused")
        return rejected_files.select("file_id", *bronze.LINEAGE, "reason")


def ingest_landing(
    spark: SparkSession, landing_dir: str, bronze_dir: str
) -> BronzeTable:
    """Ingest unprocessed files from the landing directory into Bronze, leaving the files unchanged."""
    table = BronzeTable(spark, bronze_dir)
    pending_files = table.unseen(list_deliveries(spark, landing_dir))
    table.load(read_deliveries(pending_files, landing_dir))
    return table


def ingest_deliveries(deliveries: DataFrame, lake_dir: str) -> BronzeTable:
    """Write each delivery row's CSV text to the landing directory, then ingest it into Bronze."""
    land_deliveries(deliveries, f"{lake_dir}/landing")
    return ingest_landing(
        deliveries.sparkSession, f"{lake_dir}/landing", f"{lake_dir}/bronze"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return the accepted records as strings, with lineage columns."""
    deliveries = read_table(spark, data_dir, "request_files")
    table = ingest_deliveries(deliveries, create_scratch_dir(spark, "bronze"))
    return table.records().drop("received_at")


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and type mismatches for each delivered file without ingesting it."""
    files = read_table(spark, data_dir, "request_files").dropDuplicates(["file_id"])
    return bronze.check_schemas(parse_csv_texts(files, "csv_text", spread_by="file_id"))
