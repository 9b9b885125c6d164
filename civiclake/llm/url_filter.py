"""URL allowlist and blocklist filtering by host and path rules, using only built-in Spark functions.

Each URL is expanded into candidate expressions that a rule could match: a host suffix followed by
a path prefix. Expressions are equi-joined to rules on a prefix of their SHA-256 digests, matches are
verified against the full digest, and the longest matching rule takes precedence. The cost per URL
depends on the depth of the rules, not on their number.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
PAGE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _hash_prefix(digest: str, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, prefix_bytes)), 16, -10).cast("long")


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Drop invalid rules, deduplicate the rest and add their digests."""
    verdict = F.col("verdict")
    host = F.col("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid)
        .groupBy(_ascii_lower(host).alias("host"), path.alias("path"))
        .agg(
            F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
        )
        .withColumn("rule", F.concat("host", "path"))
        .withColumn("rule_digest", _digest("rule"))
        .withColumn("hash_prefix", _hash_prefix("rule_digest", prefix_bytes))
    )


def _build_url_expressions(rule_index: DataFrame) -> Column:
    """Build a row's candidate expressions from ``host`` and ``path``, only at depths that the rules use.

    Depth is measured in host labels, in directories, or in characters for a rule that ends within a
    path segment. The number of depths is bounded by the length of the longest rule.
    """
    host, path = F.col("host"), F.col("path")
    is_dir = path.endswith("/")
    label_counts, dir_depths, path_lengths = rule_index.agg(
        F.collect_set(F.size(F.split(host, r"\."))),
        F.collect_set(F.when(is_dir, F.size(F.split(path, "/")) - 1)),
        F.collect_set(F.when(~is_dir, F.length(path))),
    ).first()

    def deduplicate(parts: list[Column]) -> Column:
        return F.array_distinct(F.array(*parts).cast("array<string>"))

    suffixes = deduplicate(
        [F.substring_index(host, ".", -count) for count in label_counts]
    )
    dir_prefixes = [
        F.concat(F.substring_index(path, "/", depth), F.lit("/"))
        for depth in dir_depths
    ]
    candidate_prefixes = deduplicate(
        [*dir_prefixes, *(F.substring(path, 1, length) for length in path_lengths)]
    )
    prefixes = F.filter(candidate_prefixes, lambda prefix: path.startswith(prefix))
    return F.flatten(
        F.transform(
            prefixes,
            lambda prefix: F.transform(suffixes, lambda s: F.concat(s, prefix)),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, ``verdict`` and ``url`` for each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path from there to ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to ``block``,
    then to the rule that sorts last. If no rule matches, ``rule`` is null and the verdict is
    ``default``. ``prefix_bytes`` (1 to 8) sets the join key size and does not affect the result.

    A null URL or one without ``://`` has an empty host and path. URLs are never truncated, null ids
    are kept, and rows are deduplicated by id and URL. A null rule path is treated as empty.
    Rules with a missing host, an unknown verdict or a non-empty path without a leading slash are ignored.
    Either table may be empty.
    """
    rule_index = materialize(_index_rules(rules, prefix_bytes))
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    probes = (
        pages.select(
            "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
        )
        .withColumn("expression", F.explode_outer(_build_url_expressions(rule_index)))
        .withColumn("digest", _digest("expression"))
        .withColumn("hash_prefix", _hash_prefix("digest", prefix_bytes))
    )
    candidates = join_lookup(
        probes,
        rule_index.drop("host", "path"),
        ["hash_prefix"],
        spread_by=["page_id", "url"],
    )
    precedence = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    best_matches = candidates.groupBy("page_id", "url", "host", "path").agg(
        F.max(verified_match).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "best.rule", verdict, "url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page URL against ``PAGE_RULES``; pages that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in PAGE_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)
