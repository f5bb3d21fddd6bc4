"""Read and write CSV files with headers as typed DataFrames."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    from_csv,
    inline,
    isnull,
    left,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    when,
)

from creditloom.functions.csv_text import (
    ends_inside_quotes,
    is_loadable,
    missing_token_to_null,
    infer_narrowest_type,
)
from creditloom.functions.names import column, quoted
from creditloom.storage.handover import publish

# Session-level config key (true or false) for whether quoted fields may contain line breaks.
MULTI_LINE_SETTING = "spark.creditloom.csvMultiLine"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into a DataFrame with lower-case column names.

    Lines end in LF or CRLF, and blank lines are skipped. A field that starts with a double quote runs to its
    closing quote, with embedded quotes escaped by doubling; in unquoted fields a quote is a literal character.
    Missing trailing fields are null. An unclosed quote, text after a closing quote or an extra field fails the job.

    Columns in ``column_types`` are cast to the given type, and an invalid value fails the job. For the other
    columns, the narrowest type that fits all values is inferred, which costs an extra pass over the data.
    Tokens such as ``NA`` become null; all other text is preserved exactly.

    ``multi_line`` specifies whether fields may contain line breaks. Multi-line files are read by one task each,
    while other files are splittable. If neither it nor ``MULTI_LINE_SETTING`` is set, it is detected with a scan.
    """
    if multi_line is None and (setting := spark.conf.get(MULTI_LINE_SETTING, None)):
        multi_line = setting.lower() == "true"
    raw_df = _read_fields(spark, path, multi_line)
    declared_types = column_types or {}
    dtypes = {
        **declared_types,
        **_infer_types(
            raw_df, [name for name in raw_df.columns if name not in declared_types]
        ),
    }
    return raw_df.select(
        *[
            _cast_or_fail(missing_token_to_null(column(name)), name, dtypes[name])
            for name in raw_df.columns
        ]
    ).toDF(*raw_df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files, each with a header, that round-trips through ``read_csv``.

    Existing output at ``path`` is replaced once the write completes. Nulls are written as empty fields, and numbers
    keep full precision. ``single_file`` writes all rows in one task, so use it only for small exports.
    """
    output_df = df.repartition(1) if single_file else df
    with publish(df.sparkSession, path) as staging_dir:
        output_df.write.csv(
            staging_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def _read_fields(spark: SparkSession, path: str, multi_line: bool | None) -> DataFrame:
    """Validate and parse records into string columns, with the same expressions in single-line and multi-line mode."""
    column_names, multi_line = _detect_layout(
        spark.read.text(path, lineSep="\n"), path, multi_line
    )
    record = col("record")
    records = _read_records(spark, path, len(column_names), multi_line).where(
        record.isNull() | record.rlike(r"[^\x00-\x20]")
    )
    error_message = concat_ws(
        ": ", lit("Bad quoting or too many fields"), "file", left(record, lit(200))
    )
    validated_record = when(is_loadable(record, len(column_names)), record).otherwise(
        raise_error(error_message)
    )
    schema = ", ".join(f"_{index} string" for index in range(len(column_names)))
    return records.select(
        inline(array(from_csv(validated_record, schema, {"escape": '"'})))
    ).toDF(*column_names)


def _detect_layout(
    lines: DataFrame, path: str, multi_line: bool | None
) -> tuple[list[str], bool]:
    """Return the column names, which must match across files, and whether any field contains a line break."""
    if multi_line is not None and len(lines.inputFiles()) <= 1:
        headers = [(line.value, multi_line) for line in lines.take(1)]
    else:
        has_line_break = (
            ends_inside_quotes(col("value")) if multi_line is None else lit(multi_line)
        )
        first_line = first(
            when(col("_metadata.file_block_start") == 0, col("value")), ignorenulls=True
        )
        file_headers = lines.groupBy("_metadata.file_path").agg(
            first_line.alias("header"), F.max(has_line_break).alias("breaks")
        )
        headers = file_headers.groupBy("header").agg(F.max("breaks")).collect()
    normalized_headers = {
        header.removeprefix(_BYTE_ORDER_MARK).removesuffix("\r").lower()
        for header, _ in headers
    }
    parsed_headers = {
        tuple(next(csv.reader([header]))) for header in normalized_headers
    }
    if len(parsed_headers) != 1:
        raise ValueError(f"{path} must have one header, but has {len(parsed_headers)}")
    return list(parsed_headers.pop()), any(
        has_line_break for _, has_line_break in headers
    )


def _read_records(
    spark: SparkSession, path: str, num_columns: int, multi_line: bool
) -> DataFrame:
    """Return the raw text of each ``record`` after the header, without its line ending, and its source ``file``."""
    reader = spark.read.options(header=True, lineSep="\n", escape='"')
    source_file = col("_metadata.file_path").alias("file")
    if not multi_line:
        lines = reader.schema("record string").csv(path, sep="\0" * 8, quote="")
        return lines.select(
            regexp_replace("record", r"\r\z", "").alias("record"), source_file
        )
    # Spark puts the raw text of records that don't match the schema in the corrupt record column. Adding an extra
    # column makes every record mismatch, except those with an extra field, for which the text is null.
    schema = (
        ", ".join(f"_{index} string" for index in range(num_columns + 1))
        + ", record string"
    )
    parsed_df = reader.schema(schema).csv(
        path, multiLine=True, columnNameOfCorruptRecord="record"
    )
    return parsed_df.select(
        when(isnull(f"_{num_columns}"), col("record")).alias("record"), source_file
    )


def _infer_types(raw_df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    if not cols:
        return {}
    exploded_df = raw_df.select(
        posexplode(array(*map(quoted, cols))).alias("slot", "text")
    )
    inferred_types = dict(
        exploded_df.groupBy("slot")
        .agg(infer_narrowest_type(missing_token_to_null(col("text"))))
        .collect()
    )
    return {
        name: inferred_types.get(index, "double") for index, name in enumerate(cols)
    }


def _cast_or_fail(raw_value: Column, column_name: str, dtype: str) -> Column:
    if dtype == "string":
        return raw_value
    cast_attempts = [raw_value.try_cast(dtype)]
    if dtype == "bigint":
        # Exports often format integer columns that contain nulls as floats (12.0 rather than 12).
        cast_attempts.append(regexp_replace(raw_value, r"\.0*\z", "").try_cast(dtype))
    cast_error = raise_error(
        concat(
            lit(f"Column {column_name} holds a value that is no {dtype}: "), raw_value
        )
    )
    return coalesce(*cast_attempts, when(raw_value.isNotNull(), cast_error))
