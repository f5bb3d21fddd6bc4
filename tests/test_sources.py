"""Tests for CSV file I/O, CSV line parsing, table profiling and prediction exports."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql.functions import count_distinct

from creditloom.functions.csv_text import MISSING_TOKENS
from creditloom.plans.intake.audits import ingest_delivery, table_profile
from creditloom.session import default_settings
from creditloom.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from creditloom.sources.csv_lines import load_lines
from creditloom.sources.predictions import export_predictions, read_predictions
from creditloom.sources.schemas import COLUMN_TYPES, SOURCE_TABLES
from creditloom.sources.tables import SourceTables, read_table
from creditloom.storage.versioned import StoredTable
from creditloom.storage.workspace import create_local_df
from tests.awkward_tables import CATEGORIES
from tests.brute_force import known, load
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal


def write_csv_file(tmp_path, text):
    path = tmp_path / "table.csv"
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("breaks", ["\n", ""])
def test_csv_round_trip_preserves_strings_and_numeric_precision(
    spark, tmp_path, breaks
):
    rng = random.Random(4)
    texts = CATEGORIES + [
        "".join(rng.choices('",\\ \t\r\n#a\N{LEAF FLUTTERING IN WIND}', k=5))
        for _ in range(500)
    ]
    texts = [text.replace("\n", breaks) for text in texts]
    doubles = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in texts
    ]
    rows = [
        (rng.randint(-(2**63), 2**63 - 1), text, number, text)
        for text, number in zip(texts, doubles)
    ]
    source_df = create_local_df(
        spark,
        [*rows, (None, None, None, None)],
        "id bigint, middle string, x double, last string",
    )
    write_csv(source_df.repartition(3), str(tmp_path / "out"))
    result_df = read_csv(spark, str(tmp_path / "out"), dict(source_df.dtypes))
    expected = [
        tuple(None if value in MISSING_TOKENS else value for value in row)
        for row in source_df.collect()
    ]
    assert sorted(map(repr, map(tuple, result_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_infers_narrowest_type_for_undeclared_columns(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}ID,Gappy,Real,Word,Empty,Declared",
        "1,2,3,4,,12.0",
        "5,NA,.5,x,,",
        "6",
    ]
    path = write_csv_file(tmp_path, "\r\n".join(lines))
    df = read_csv(spark, path, {"declared": "bigint"})
    expected_types = ["bigint", "double", "double", "string", "double", "bigint"]
    assert df.dtypes == list(
        zip(["id", "gappy", "real", "word", "empty", "declared"], expected_types)
    )
    assert_rows_equal(
        df,
        [
            (1, 2.0, 3.0, "4", None, 12),
            (5, None, 0.5, "x", None, None),
            (6, *[None] * 5),
        ],
    )


@pytest.mark.parametrize("value", ["twelve", "12.5"])
def test_declared_type_mismatch_fails_job(spark, tmp_path, value):
    with pytest.raises(SPARK_JOB_ERRORS, match=f"no bigint: {value}"):
        read_csv(
            spark, write_csv_file(tmp_path, f"n\n1\n{value}\n"), {"n": "bigint"}
        ).collect()


@pytest.mark.parametrize(
    ("text", "is_split"), [('one "line", quoted', True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_records_are_multiline(
    spark, tmp_path, text, is_split
):
    field = (text * 20).replace('"', '""')
    path = write_csv_file(
        tmp_path,
        "id,text\n" + "".join(f'{row_id},"{field}"\n' for row_id in range(50_000)),
    )
    df = read_csv(spark, path, {"id": "bigint", "text": "string"})
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows_equal(
        df.groupBy("text").agg(count_distinct("id")), [(text * 20, 50_000)]
    )


# Synthetic irregular and deliberately malformed records, mapped to their expected rows or None if the read should fail.
IRREGULAR_RECORDS = {
    '1,"never closed\n': None,
    '1,"a"b\n': None,
    "1,Cash, loan\n": None,
    "1,,\n": None,
    "1,a,b,c\n": None,
    '1,C\r\n2,NA\r\n\r\n3,"q"\r\n4\r\n': [
        ("1", "C"),
        ("2", None),
        ("3", "q"),
        ("4", None),
    ],
    '1,5" nail\n2, "6" \n': [("1", '5" nail'), ("2", ' "6" ')],
    '1,"x\r\n\r\n2,y\nz"\r\n"3\n",5" nail\n': [
        ("1", "x\r\n\r\n2,y\nz"),
        ("3\n", '5" nail'),
    ],
}


@pytest.mark.parametrize(
    ("padding", "multi_line"), [(0, None), (3_000, None), (3_000, True)]
)
@pytest.mark.parametrize("records", IRREGULAR_RECORDS)
def test_irregular_records_are_parsed_or_rejected_consistently_across_read_modes(
    spark, tmp_path, records, padding, multi_line
):
    path = write_csv_file(
        tmp_path, "a,b\n" + "0,padding\n" * padding + records + "0,padding\n" * padding
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, path, {"a": "string", "b": "string"}, multi_line)
        if IRREGULAR_RECORDS[records]:
            assert_rows_equal(
                df, IRREGULAR_RECORDS[records] + [("0", "padding")] * 2 * padding
            )
        else:
            with pytest.raises(
                SPARK_JOB_ERRORS, match="Bad quoting or too many fields"
            ):
                df.count()


def test_embedded_newline_fails_job_when_multiline_is_disabled(spark, tmp_path):
    with default_settings(spark, {MULTI_LINE_SETTING: "false"}), pytest.raises(
        SPARK_JOB_ERRORS, match="Bad quoting"
    ):
        read_csv(spark, write_csv_file(tmp_path, 'a,b\n1,"two\nlines"\n')).collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "other.csv").write_text("b,a\n1,2\n")
    write_csv_file(tmp_path, "a,b\n1,2\n")
    with pytest.raises(ValueError, match="one header"):
        read_csv(spark, str(tmp_path), multi_line=False)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau.parquet"):
        read_table(spark, str(tmp_path), "bureau")


def test_failed_ingest_resumes_with_correct_control_totals(
    spark, awkward_dir, tmp_path
):
    for name in SOURCE_TABLES:
        write_csv(
            spark.read.parquet(f"{awkward_dir}/{name}.parquet"),
            str(tmp_path / "in" / f"{name.upper()}.csv"),
        )
    expected = []
    for name in SOURCE_TABLES:
        rows = load(awkward_dir, name)
        for column, dtype in COLUMN_TYPES[name].items():
            values = [
                value for value in known(rows, column) if value not in MISSING_TOKENS
            ]
            total = float(sum(map(len, values) if dtype == "string" else values))
            expected.append((name, column, len(rows), len(rows) - len(values), total))
    # Inject a synthetic malformed file so that the first run fails after other tables have been ingested.
    malformed_file = tmp_path / "in" / "BUREAU.csv" / "damaged.csv"
    malformed_file.write_text(",".join(COLUMN_TYPES["bureau"]) + "\ntwelve\n")
    with pytest.raises(SPARK_JOB_ERRORS, match="twelve"):
        ingest_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    malformed_file.write_text("")
    assert_rows_equal(
        ingest_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out")), expected
    )
    assert (
        dict(SourceTables(spark, str(tmp_path / "out"))["bureau"].dtypes)
        == COLUMN_TYPES["bureau"]
    )


def test_table_profile_and_previews(spark, awkward_dir, tmp_path):
    expected = []
    for name in SOURCE_TABLES:
        rows = load(awkward_dir, name)
        types = COLUMN_TYPES[name]
        for position, (column, dtype) in enumerate(types.items(), start=1):
            values = known(rows, column)
            min_max = (
                (None, None)
                if dtype == "string"
                else (float(values[0]), float(values[-1]))
            )
            expected.append(
                (
                    name,
                    column,
                    position,
                    dtype,
                    len(rows),
                    len(types),
                    len(rows) - len(values),
                    *min_max,
                )
            )
    assert_rows_equal(table_profile(spark, awkward_dir, str(tmp_path)), expected)
    assert StoredTable(spark, f"{tmp_path}/previews/bureau").read().count() == 5


def test_invalid_lines_are_quarantined_unchanged_with_reason(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "bureau_csv_lines")
    result = load_lines(lines_df, COLUMN_TYPES["bureau"], "sk_id_bureau", str(tmp_path))
    assert result.quarantined.drop("reason").exceptAll(lines_df).isEmpty()
    record_count = lines_df.where("line_no <> 1 AND line_text <> ''").count()
    assert result.accepted.count() + result.quarantined.count() == record_count
    reasons = {row.line_text: row.reason for row in result.quarantined.collect()}
    expected = {
        '19,2,"open': "bad_quoting",
        ",,,,,,,,,,": "extra_fields",
        "24.0,2": "bad_number",
        "NA": "missing_id",
    }
    assert expected.items() <= reasons.items()


def test_export_overwrites_previous_export(spark, tmp_path):
    schema = "target double, sk_id_curr bigint"
    export_predictions(create_local_df(spark, [(0.5, 1)], schema), str(tmp_path))
    export_predictions(
        create_local_df(spark, [(0.1 + 0.2, 2**40), (None, 1)], schema),
        str(tmp_path),
        single_file=True,
    )
    assert dict(read_predictions(spark, str(tmp_path)).collect()) == {
        2**40: 0.1 + 0.2,
        1: None,
    }
    (csv_file,) = tmp_path.rglob("*.csv")
    header, *lines = csv_file.read_text().splitlines()
    assert (header, sorted(lines)) == (
        "SK_ID_CURR,TARGET",
        ["1,", "1099511627776,0.30000000000000004"],
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    path = write_csv_file(tmp_path, "a\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert read_csv(spark, path).columns == ["a"]
