"""Parsing, validation and type inference for raw CSV lines that may be malformed.

The input has one row per line, with ``line_id``, ``file_name``, ``line_no`` and ``line_text``.
Each line is validated independently, so a file of any size can be distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from creditloom.functions.aggregates import row_count
from creditloom.functions.csv_text import (
    parse_field,
    matches_schema,
    is_valid_record,
    infer_narrowest_type,
    split_record,
)
from creditloom.functions.names import alias_columns
from creditloom.functions.scalars import row_sum
from creditloom.storage.versioned import VersionedFolder

# In order of precedence: each line is assigned the first status that applies.
VALIDATION_STATUSES = (
    "skipped",
    "bad_quoting",
    "extra_fields",
    "bad_number",
    "missing_id",
    "accepted",
)


class LoadedLines(NamedTuple):
    """The accepted and quarantined rows written by ``load_lines``."""

    accepted: DataFrame
    quarantined: DataFrame


def _is_header_or_empty() -> Column:
    return (col("line_no") == 1) | (col("line_text") == "")


def validate_lines(
    lines: DataFrame, column_types: Mapping[str, str], id_column: str
) -> DataFrame:
    """Add each line's validation status as ``verdict`` and, if it matches the schema, its typed fields."""
    line = col("line_text")
    fields = when(matches_schema(line, list(column_types.values())), split_record(line))
    values = {
        name: parse_field(get("_fields", i), dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    parsed = lines.withColumn("_fields", fields).withColumns(values)

    non_empty_count = array_size(array_remove("_fields", ""))
    parsed_count = row_sum(
        [isnotnull(name).cast("int") for name in column_types], skip_nulls=False
    )
    mismatch_reason = (
        when(~is_valid_record(line), "bad_quoting")
        .when(~is_valid_record(line, len(column_types)), "extra_fields")
        .otherwise("bad_number")
    )
    status = (
        when(_is_header_or_empty(), "skipped")
        .when(isnull("_fields"), mismatch_reason)
        .when(parsed_count < non_empty_count, "bad_number")
        .when(isnull(id_column), "missing_id")
        .otherwise("accepted")
    )
    return parsed.withColumn("verdict", status).drop("_fields")


def load_lines(
    lines: DataFrame, column_types: Mapping[str, str], id_column: str, path: str
) -> LoadedLines:
    """In a single pass, write valid lines as typed rows and quarantine invalid ones with their raw text and reason."""
    is_accepted = col("verdict") == "accepted"
    validated = validate_lines(
        lines.where(~_is_header_or_empty()), column_types, id_column
    ).select(
        "line_id",
        "file_name",
        "line_no",
        when(~is_accepted, col("line_text")).alias("line_text"),
        when(~is_accepted, col("verdict")).alias("reason"),
        *column_types,
        when(is_accepted, "accepted").otherwise("quarantined").alias("outcome"),
    )
    with VersionedFolder(lines.sparkSession, path).new_version() as version_path:
        validated.write.partitionBy("outcome").parquet(version_path)
    stored = lines.sparkSession.read.schema(validated.schema).parquet(version_path)
    return LoadedLines(
        stored.where(col("outcome") == "accepted").select("line_id", *column_types),
        stored.where(col("outcome") == "quarantined").drop("outcome", *column_types),
    )


def count_validation_statuses(
    lines: DataFrame, column_types: Mapping[str, str], id_column: str
) -> DataFrame:
    """Return one row per file with its total line count and a count for each validation status."""
    counts = {
        status: count_if(col("verdict") == status) for status in VALIDATION_STATUSES
    }
    validated = validate_lines(lines, column_types, id_column)
    return validated.groupBy("file_name").agg(
        row_count().alias("line_count"), *alias_columns(counts)
    )


def infer_column_types(lines: DataFrame, width: int) -> DataFrame:
    """Infer the narrowest type for each of the ``width`` columns per file, using all well-formed records."""
    line = col("line_text")
    padded = F.slice(concat(split_record(line), array_repeat(lit(""), width)), 1, width)
    records = lines.where(~_is_header_or_empty() & is_valid_record(line, width))
    cells = records.select(
        "file_name", posexplode(padded).alias("index", "text")
    ).replace("", None, "text")
    return cells.groupBy("file_name", (col("index") + 1).alias("position")).agg(
        row_count().alias("records"),
        count_if(col("text").isNull()).alias("missing_count"),
        infer_narrowest_type(col("text")).alias("inferred_type"),
    )
