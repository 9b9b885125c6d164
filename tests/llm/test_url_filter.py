"""Tests for URL rule matching against brute-force and SQL references. All hosts are synthetic."""

import random
import re

import pytest

from civiclake.llm.url_filter import PAGE_RULES, classify_urls, url_verdicts
from tests.llm.corpus import create_dataframe, add_conflicting_columns
from tests.support import assert_same_rows, index_by_key, records, run_definition

PAGE_COLUMNS = "page_id long, url string"
RULE_COLUMNS = "verdict string, host string, path string"

# Maps each URL to its expected (host, path, matched rule) under PAGE_RULES.
CASES = {
    "https://WWW.Example.com/en/a?x=/es/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "http://example.com/en": ("example.com", "/en", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com?/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "://net/es/\nhttp://example.com/": ("net", "/es/\nhttp://example.com/", "net/es/"),
    "http://É.org/": ("É.org", "/", None),
    "http://"
    + "a." * 20_000
    + "net"
    + "/fr" * 20_000: ("a." * 20_000 + "net", "/fr" * 20_000, "net/fr/"),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_parses_urls_and_matches_on_domain_label_boundaries(spark):
    pages_df = add_conflicting_columns(
        create_dataframe(spark, PAGE_COLUMNS, enumerate(CASES)),
        "host",
        "path",
        "rule",
        "verdict",
    )
    actual = index_by_key(
        classify_urls(
            pages_df,
            add_conflicting_columns(
                create_dataframe(spark, RULE_COLUMNS, PAGE_RULES), "rule", "url"
            ),
        ),
        "url",
    )
    assert {
        url: (row["host"], row["path"], row["rule"]) for url, row in actual.items()
    } == CASES


@pytest.mark.parametrize("prefix_bytes", [1, 8])
def test_many_rules_match_brute_force_despite_colliding_prefixes(
    either_spark, prefix_bytes
):
    rng = random.Random(14)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))]
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(150)]
    addresses = (
        [generate_address() for _ in range(300)] + [("a.b", "/x")] * 150 + [("c", "/")]
    )
    pages_df = create_dataframe(
        either_spark,
        PAGE_COLUMNS,
        enumerate(f"http://{host}{path}" for host, path in addresses),
    )
    actual = index_by_key(
        classify_urls(
            pages_df,
            create_dataframe(either_spark, RULE_COLUMNS, rules),
            "block",
            prefix_bytes,
        ),
        "page_id",
    )
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        assert (actual[page_id]["verdict"], actual[page_id]["rule"]) == max(
            matching_rules, default=(0, "block", None)
        )[1:]


def test_handles_edge_case_rules_and_duplicate_pages(spark):
    invalid_rules = [
        (None, "a.org", "/x"),
        ("maybe", "a.org", "/x"),
        ("allow", None, "/"),
        ("allow", "a.or", "g/x"),
    ]
    rules_df = create_dataframe(
        spark,
        RULE_COLUMNS,
        [
            ("allow", "org", ""),
            ("block", "ORG", None),
            ("block", "", ""),
            *invalid_rules,
        ],
    )
    pages_df = create_dataframe(
        spark,
        PAGE_COLUMNS,
        [(1, "http://a.org/x"), (1, "http://a.org/x"), (None, None)],
    )
    actual_df = (
        classify_urls(pages_df, rules_df)
        .select("page_id", "rule", "verdict")
        .orderBy("page_id")
    )
    assert actual_df.collect() == [(None, None, "allow"), (1, "org", "block")]


def test_empty_tables(spark):
    pages_df = create_dataframe(spark, PAGE_COLUMNS, [(1, "http://a.com/")])
    rules_df = create_dataframe(spark, RULE_COLUMNS, PAGE_RULES)
    assert records(classify_urls(pages_df.limit(0), rules_df)) == []
    assert classify_urls(pages_df, rules_df.limit(0)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]


def test_url_verdicts_match_sql_and_use_equi_join_without_python_udfs(
    spark, medium_dir, capsys
):
    verdicts_df = url_verdicts(spark, medium_dir)
    assert_same_rows(verdicts_df, run_definition("url_verdicts", medium_dir))
    verdicts_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )
