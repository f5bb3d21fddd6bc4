"""Test that Bloom filter cascades are exact and URL verdicts match brute-force rule evaluation."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm.bloom_cascade import build_cascade
from creditloom.llm.url_filter import apply_url_rules
from creditloom.storage.workspace import create_local_df
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.samples import with_colliding_columns

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://",
    "http://a?x/y",
    "http://A.É#/x",
    "x://b./x",
    "a://b/x://a/\ny",
]


def reference_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_cascade_is_compact_and_exact_on_known_keys(spark):
    universe = spark.range(60_000).select(col("id").cast("string"))
    cascade = build_cascade(
        universe.where(col("id").endswith("07")), universe.union(universe)
    )
    keys = [str(i) for i in range(60_000)]
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("07") for key in keys
    ]
    assert (
        len(cascade.levels) > 2
        and sum(level.value[1].nbytes for level in cascade.levels) < 3 * 600
    )


@pytest.mark.parametrize("rules_per_pass", [100, 25])
def test_applies_longest_matching_rule_without_join(spark, rules_per_pass):
    rng = random.Random(1)

    def make_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randrange(max_parts)))

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(25)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(
            "https://{}{}".format(*make_host_and_path(4))
            + rng.choice(["", "?q=/x", "#x"])
            for _ in range(600)
        ),
    ]
    pages = with_colliding_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "verdict",
        "key",
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "b/", "block")]
    result = apply_url_rules(
        pages,
        create_local_df(spark, [*rules, *rules, *invalid_rules], RULE_SCHEMA),
        rules_per_pass=rules_per_pass,
    )
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_rows_equal(
        result.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert not re.search("Join|Exchange", physical_plan(result))


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    pages = create_local_df(spark, [("http://a/",)], "url string")
    rules = create_local_df(spark, [("a", None, "allow")], RULE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0), default="block"),
        [("http://a/", "a", "/", None, "block")],
    )
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(pages, rules.withColumn("verdict", lit("maybe")))
