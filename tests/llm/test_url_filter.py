"""Tests that the longest matching rule applies regardless of rule list size or hash collisions. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from creditproof.llm.url_filter import (
    DigestArray,
    compile_rules,
    filter_urls,
    serialize_entries,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, physical_plan

parametrize_lookup_strategy = pytest.mark.parametrize(
    "bound", [2**20, 0], ids=["shipped", "joined"]
)


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(urls, "page_id bigint, url string")
    compiled_rules = compile_rules(
        spark.createDataFrame(rules, "rule string, verdict string"), **options
    )
    return filter_urls(
        pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))),
        compiled_rules,
        default="block",
    )


@parametrize_lookup_strategy
def test_sharded_rule_lookup_matches_brute_force(spark, bound):
    rng = random.Random(1)

    def make_url_parts():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    rules = {make_url_parts(): rng.choice(["allow", "block"]) for _ in range(150)}
    urls = [make_url_parts() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages = [
        (page_id, f"https://{host.upper()}{path}?q")
        for page_id, (host, path) in enumerate(urls)
    ]
    rule_rows = [("".join(rule), verdict) for rule, verdict in rules.items()]
    n_files = len(spark.sparkContext.listFiles)
    result_df = run_url_filter(
        spark, pages, rule_rows, shard_bytes=3_000, max_shipped_bytes=bound
    )
    assert (
        ("Exchange" not in physical_plan(result_df))
        == (len(spark.sparkContext.listFiles) > n_files)
        == (bound > 0)
    )
    assert_same_rows(result_df.collect(), expected)


def test_hash_collisions_are_resolved_by_name(tmp_path):
    (path := tmp_path / "array").write_bytes(
        serialize_entries(
            pa.table({"key": [-1, 7, 7, 7], "name": ["w", "x", "y", "z"]})
        )
    )
    matches = DigestArray(str(path)).find(
        np.array([7, 7, 7, 8, -1]), pa.array(["z", "w", "x", "x", "w"])
    )
    assert {position: entry["name"] for position, entry in matches} == {
        0: "z",
        2: "x",
        4: "w",
    }


@parametrize_lookup_strategy
def test_edge_case_rows_and_rules(spark, bound):
    rules = [("A.org/", "allow"), ("a.org/", "block"), (None, None), ("b.org", "allow")]
    urls = [
        (None, None),
        (1, "x://a.org/"),
        (1, "x://a.org/"),
        (2, "x://b.org"),
        (3, ""),
    ]
    result_df = run_url_filter(spark, urls, rules, max_shipped_bytes=bound)
    blocked_duplicates = [(1, "a.org", "/", "a.org/", "block")] * 2
    other_rows = [
        (None, "", "", None, "block"),
        (2, "b.org", "", "b.org", "allow"),
        (3, "", "", None, "block"),
    ]
    assert_same_rows(result_df.collect(), blocked_duplicates + other_rows)


@parametrize_lookup_strategy
def test_empty_input_or_empty_rules(spark, bound):
    assert (
        run_url_filter(
            spark, [], [("org/", "allow")], max_shipped_bytes=bound
        ).collect()
        == []
    )
    assert run_url_filter(
        spark, [(1, "x://org/")], [], max_shipped_bytes=bound
    ).collect() == [(1, "org", "/", None, "block")]


def test_raises_on_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdicts"):
        run_url_filter(spark, [], [("org/", "deny")])
