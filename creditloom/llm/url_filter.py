"""Allow or block URLs by host and path rules, without joining the pages to the rules.

Each URL is expanded into the few candidate keys that a matching rule could have. Bloom filter cascades built
over all keys in the corpus determine exactly which keys are rules, and which of those are block rules.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from creditloom.llm.arrays import run_start_mask
from creditloom.llm.bloom_cascade import build_cascade
from creditloom.llm.distributed import stored

ALLOW, BLOCK = "allow", "block"

# Keeps the cascades for one pass below 100 MB, even with a trillion candidate keys.
RULES_PER_PASS = 10_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def _candidate_rule_keys(
    host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Combine each host suffix with each path prefix, at the lengths used by the rules, longest host first."""
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    empty_array = array().cast("array<string>")

    def build_domain_keys(n_labels: int) -> Column:
        domain = substring_index(host, ".", -n_labels)
        keys = transform(
            prefix_lengths, lambda length: concat(domain, left(path, length))
        )
        return when(_label_count(host) >= n_labels, keys).otherwise(empty_array)

    return concat(
        empty_array, *map(build_domain_keys, sorted(label_counts, reverse=True))
    )


def _match_longest_rule(pages: DataFrame, keys: Column, rules: DataFrame) -> Column:
    """Return the longest of each page's ``keys`` that matches a rule, if any, with that rule's verdict."""
    rule_cascade = build_cascade(rules.select("key"), pages.select(explode(keys)))
    block_cascade = build_cascade(
        rules.where(col("verdict") == BLOCK).select("key"), rules.select("key")
    )

    @arrow_udf("rule string, verdict string")
    def match_rule(candidates: pa.Array) -> pa.Array:
        encoded = pc.list_flatten(candidates).dictionary_encode()
        distinct_keys = encoded.dictionary
        key_idx = encoded.indices.to_numpy()
        row_idx = pc.list_parent_indices(candidates).to_numpy()
        is_match = rule_cascade.contains(distinct_keys)[key_idx]
        key_idx = key_idx[is_match]
        row_idx = row_idx[is_match]
        order = np.lexsort(
            (-pc.utf8_length(distinct_keys).to_numpy()[key_idx], row_idx)
        )
        longest_matches = order[run_start_mask(row_idx[order])]
        best_key_idx = np.full(len(candidates), -1)
        best_key_idx[row_idx[longest_matches]] = key_idx[longest_matches]
        fields = [
            distinct_keys,
            pc.if_else(block_cascade.contains(distinct_keys), BLOCK, ALLOW),
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "verdict"]).take(
            pa.array(best_key_idx, mask=best_key_idx < 0)
        )

    return match_rule(keys)


def _precedence(rule: Column) -> Column:
    return array(
        zeroifnull(F.length(rule)), zeroifnull(F.length(substring_index(rule, "/", 1)))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` and its ``verdict`` to each row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    when its path is a prefix of the URL's; a null path is treated as empty. The longest rule (host plus path)
    takes precedence, with ties broken by the longer host. Block overrides allow if a rule is listed as both.
    If no rule matches, as for a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    Rules with no host, or with a non-empty path that doesn't start with ``/``, are ignored. Existing columns
    with any of the four output names are overwritten. Rule sets larger than ``rules_per_pass`` are applied in
    multiple passes to bound the broadcast size.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = rules.where(
        (host != "") & ((path == "") | path.startswith("/"))
    ).withColumn("key", concat(host, path))
    size_aggs = collect_set(_label_count(host)), collect_set(F.length(path))
    count_aggs = count("*"), count_if(col("verdict").isin(ALLOW, BLOCK))
    label_counts, path_lengths, n_rules, n_valid_rules = rules.agg(
        *size_aggs, *count_aggs
    ).first()
    if n_valid_rules < n_rules or default not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict must be {ALLOW} or {BLOCK}")

    url = col("url").cast("string")
    default_cols = {"rule": lit(None).cast("string"), "verdict": lit(default)}
    result = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), **default_cols}
    )
    keys = _candidate_rule_keys(col("host"), col("path"), label_counts, path_lengths)
    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_index in range(n_passes):
        result = stored(result) if pass_index else result
        rule_match = _match_longest_rule(
            result,
            keys,
            rules.where(pmod(xxhash64("key"), lit(n_passes)) == pass_index),
        )
        takes_precedence = _precedence(rule_match["rule"]) > _precedence(col("rule"))
        result = result.withColumns(
            {
                name: when(takes_precedence, rule_match[name]).otherwise(col(name))
                for name in default_cols
            }
        )
    return result
