"""Gold job: publish and refresh the monthly and lifetime aggregates, and publish the detail table."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import total
from civiclake.inputs import load_offices, load_silver
from civiclake.jobs import silver
from civiclake.jobs.concurrency import run_concurrently
from civiclake.jobs.history import RequestStore, open_store, upsert
from civiclake.operators.columns import union_all
from civiclake.operators.joins import join_null_safe
from civiclake.operators.sieve import KeyFilter
from civiclake.plans.gold import (
    PERIOD,
    build_detail,
    build_mart,
    dimensions,
    expand_grains,
    mart_schema,
    normalize,
    summarize_cells,
)
from civiclake.policy import ALTERNATIVE_GOLD, DEFAULT_GOLD, GoldPolicy
from civiclake.session import LIFETIME_BUCKETS
from civiclake.sources import folders
from civiclake.sources.buckets import BUCKET_COLUMN
from civiclake.sources.exports import read_raw_requests
from civiclake.sources.publishing import Release, finish_publishing, publishing
from civiclake.sources.scratch import materialize, create_scratch_dir, scratch_scope
from civiclake.sources.tables import (
    read_with_schema,
    read_partitions,
    read_silver_requests,
    table_path,
    write_table,
)
from civiclake.vocabulary import MEASURE_FIELDS

# Tables in a Gold directory.
MART_TABLE = "service_kpis"
DETAIL_TABLE = "request_detail"

_PARTITION_COLUMNS = (*PERIOD, BUCKET_COLUMN)
# Stored in the Gold table directory. Parquet readers skip it because of the leading underscore.
_EDITION_PATH = f"{MART_TABLE}.parquet/_edition.json"


class LayerMismatchError(RuntimeError):
    """Raised when a written layer fails row count reconciliation against its upstream layer."""


class PolicyMismatchError(ValueError):
    """Raised when the requested policy differs from the one Gold was published with."""


@dataclass(frozen=True)
class Edition:
    """Metadata stored with a Gold table so that incremental refreshes use the same settings."""

    policy: GoldPolicy
    lifetime_buckets: int
    # Path and version of the source store as of the last refresh.
    store: str | None = None
    store_version: int = 0

    @classmethod
    def read(cls, spark: SparkSession, gold_dir: str) -> "Edition":
        finish_publishing(spark, gold_dir)
        if not folders.exists(spark, f"{gold_dir}/{_EDITION_PATH}"):
            raise FileNotFoundError(f"{gold_dir} holds no published Gold table")
        metadata = folders.read_json(spark, f"{gold_dir}/{_EDITION_PATH}")
        options = metadata.pop("policy").items()
        return cls(
            GoldPolicy(
                **{name: tuple(v) if isinstance(v, list) else v for name, v in options}
            ),
            **metadata,
        )

    def bucket(self) -> Column:
        """Hash lifetime cells into buckets by key to limit rewrites. Monthly cells all use bucket 0."""
        return F.pmod(
            F.hash(*dimensions(self.policy)), F.lit(self.lifetime_buckets)
        ) * F.col("is_lifetime")

    def stage(self, release: Release, cells: DataFrame) -> DataFrame:
        """Stage the cells and metadata, rebalancing to avoid small files, and return the staged cells."""
        bucketed_cells = cells.withColumn(BUCKET_COLUMN, self.bucket()).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        staged_cells = write_table(
            bucketed_cells, release.staging, MART_TABLE, _PARTITION_COLUMNS
        )
        folders.write_json(
            cells.sparkSession, f"{release.staging}/{_EDITION_PATH}", asdict(self)
        )
        return staged_cells.drop(BUCKET_COLUMN)


def require_equal(description: str, expected: object, actual: object) -> None:
    if expected != actual:
        raise LayerMismatchError(f"{description}: expected {expected}, found {actual}")


def read_mart(spark: SparkSession, gold_dir: str) -> DataFrame:
    return read_with_schema(
        spark,
        table_path(gold_dir, MART_TABLE),
        mart_schema(Edition.read(spark, gold_dir).policy),
    )


def check_totals(
    mart: DataFrame, requests: DataFrame, policy: GoldPolicy = DEFAULT_GOLD
) -> None:
    """Raise unless lifetime totals match the request count and monthly totals match the dated request count."""
    requests_with_id = normalize(requests, policy).filter(F.isnotnull("request_id"))
    expected = requests_with_id.agg(F.count("*"), F.count("created_at"))
    request_count = F.col("total_requests")
    is_lifetime = F.col("is_lifetime")
    actual = mart.agg(
        total(request_count * is_lifetime), total(request_count * (1 - is_lifetime))
    )
    counts = run_concurrently(mart.sparkSession, expected.first, actual.first)
    require_equal("lifetime and monthly requests", *map(tuple, counts))


def stage_gold(
    release: Release, requests: DataFrame, offices: DataFrame, policy: GoldPolicy
) -> DataFrame:
    """Stage the Gold table in a release, validate its totals and return the staged table."""
    edition = Edition(policy, LIFETIME_BUCKETS.of(requests.sparkSession))
    mart = edition.stage(release, build_mart(requests, offices, policy))
    check_totals(mart, requests, policy)
    return mart


def publish_gold(
    requests: DataFrame,
    offices: DataFrame,
    gold_dir: str,
    policy: GoldPolicy = DEFAULT_GOLD,
) -> DataFrame:
    """Overwrite the Gold table if the new totals reconcile, and return the published table."""
    with publishing(requests.sparkSession, gold_dir) as release:
        stage_gold(release, requests, offices, policy)
    return read_mart(requests.sparkSession, gold_dir)


def publish_detail(
    requests: DataFrame,
    offices: DataFrame,
    gold_dir: str,
    policy: GoldPolicy = DEFAULT_GOLD,
) -> DataFrame:
    """Overwrite the detail table after checking that the office join preserved the row count."""
    with publishing(requests.sparkSession, gold_dir) as release:
        detail = write_table(
            build_detail(requests, offices, policy), release.staging, DETAIL_TABLE
        )
        requests_with_id = normalize(requests, policy).filter(F.isnotnull("request_id"))
        require_equal("detail rows", requests_with_id.count(), detail.count())
    return read_with_schema(
        requests.sparkSession, table_path(gold_dir, DETAIL_TABLE), detail.schema
    )


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    policy: GoldPolicy = DEFAULT_GOLD,
) -> DataFrame:
    """Publish Gold from a Silver directory. Date and numeric columns may be typed or strings."""
    return publish_gold(*silver.read_silver(spark, silver_dir), gold_dir, policy)


def _exclude_affected_cells(cells: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Anti-join the cells against ``affected_keys``, which may contain duplicates."""
    key = F.struct(*affected_keys.columns).alias("_cell")
    return (
        cells.select("*", key)
        .join(affected_keys.select(key).distinct(), "_cell", "anti")
        .drop("_cell")
    )


def _stage_refresh(
    release: Release,
    store: RequestStore,
    since_version: int,
    offices: DataFrame,
    gold_dir: str,
    edition: Edition,
) -> None:
    """Stage the partitions containing cells affected by store changes after ``since_version``."""
    policy = edition.policy
    keys = (*PERIOD, *dimensions(edition.policy))
    changed_rows = expand_grains(
        normalize(store.replaced_and_new_rows(since_version), policy)
    )
    affected_keys = materialize(changed_rows.select(*keys))
    values = (*map(F.col, PERIOD), edition.bucket())
    partition = F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), value)
            for name, value in zip(_PARTITION_COLUMNS, values)
        ),
    )
    partitions = [
        name for (name,) in affected_keys.select(partition).distinct().collect()
    ]
    published_cells = read_partitions(
        store.spark, table_path(gold_dir, MART_TABLE), partitions, mart_schema(policy)
    )
    key_filter = KeyFilter(affected_keys)
    candidate_cells, unchanged_cells = key_filter.split(published_cells)
    # False positives from the key filter also keep their published rows.
    false_positives = materialize(
        _exclude_affected_cells(
            candidate_cells,
            KeyFilter(candidate_cells.select(*keys)).split(affected_keys)[0],
        )
    )
    request_rows = key_filter.split(
        expand_grains(normalize(store.read_latest(), policy))
    )[0]
    request_rows = request_rows.filter(partition.isin(partitions))
    request_rows = materialize(
        request_rows.select(*keys, "month_start", "request_id", *MEASURE_FIELDS)
    )
    possible_duplicates, recomputed_cells = KeyFilter(
        false_positives.select(*keys)
    ).split(materialize(summarize_cells(request_rows, offices, policy)))
    staged_cells = edition.stage(
        release,
        union_all(
            [
                recomputed_cells,
                join_null_safe(possible_duplicates, false_positives, keys, "anti"),
                false_positives,
                unchanged_cells,
            ]
        ),
    )
    expected_counts = unchanged_cells.select("total_requests").union(
        request_rows.agg(F.count("request_id"))
    )
    checks = [
        cells.agg(total("total_requests")).first
        for cells in (expected_counts, staged_cells)
    ]
    if since_version == 0:
        # On the first refresh from a store, also verify that Gold was published from the same requests.
        negated_cells = published_cells.withColumn(
            "total_requests", -F.col("total_requests")
        )
        refreshed_mart = union_all(
            [read_mart(store.spark, gold_dir), negated_cells, staged_cells]
        )
        checks.append(lambda: check_totals(refreshed_mart, store.read_latest(), policy))
    require_equal(
        "requests of the refreshed cells", *run_concurrently(store.spark, *checks)[:2]
    )
    release.parts.extend(
        [
            *(f"{MART_TABLE}.parquet/{partition}" for partition in partitions),
            _EDITION_PATH,
        ]
    )


def refresh_gold(
    store: RequestStore,
    offices: DataFrame,
    gold_dir: str,
    policy: GoldPolicy | None = None,
) -> DataFrame:
    """Incrementally refresh Gold from the store's unapplied merges, using the published policy.

    Only affected cells are recomputed, from their source requests, so quantiles stay exact. Only their
    monthly partitions and lifetime buckets are replaced, in a single commit. An interrupted refresh is
    safe to retry.
    """
    spark = store.spark
    current_edition = Edition.read(store.spark, gold_dir)
    if policy not in (None, current_edition.policy):
        raise PolicyMismatchError(
            f"{gold_dir} was published under {current_edition.policy}; publish it anew instead"
        )
    new_edition = replace(
        current_edition,
        store=folders.qualify_path(spark, store.path),
        store_version=store.version(),
    )
    since_version = (
        current_edition.store_version
        if current_edition.store == new_edition.store
        else 0
    )
    if since_version < new_edition.store_version:
        with publishing(spark, gold_dir) as release, scratch_scope(spark):
            _stage_refresh(
                release, store, since_version, offices, gold_dir, new_edition
            )
    return read_mart(spark, gold_dir)


def _load_stored_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_silver_requests(spark, data_dir), load_offices(spark, data_dir)


def gold_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Gold job on the stored requests."""
    return publish_gold(
        *_load_stored_inputs(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def gold_from_text_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Gold job on requests with string dates and numbers. Unparseable values become null."""
    requests = read_raw_requests(spark, data_dir)
    offices = load_offices(spark, data_dir)
    return publish_gold(requests, offices, create_scratch_dir(spark, "gold"))


def gold_alternative_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold by subcategory with a 48-hour SLA, excluding voided requests and merging nonstandard statuses."""
    return build_mart(*_load_stored_inputs(spark, data_dir), ALTERNATIVE_GOLD)


def gold_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the row-level detail table for the stored requests."""
    return publish_detail(
        *_load_stored_inputs(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold from the stored requests, clean and upsert the raw ones, and refresh the affected cells."""
    lake_dir = create_scratch_dir(spark, "lake")
    stored_requests, offices = _load_stored_inputs(spark, data_dir)
    store = open_store(stored_requests, f"{lake_dir}/store")
    run_concurrently(
        spark,
        lambda: publish_gold(stored_requests, offices, f"{lake_dir}/gold"),
        lambda: upsert(store, load_silver(spark, data_dir)),
    )
    return refresh_gold(store, offices, f"{lake_dir}/gold")
