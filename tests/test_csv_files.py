"""Tests for the CSV reader. The malformed files in this module are synthetic."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest

from coppice.datasets import VIEWING
from coppice.plans import ingest
from coppice.sources.csv_files import audit_lines, read_csv, read_lines
from coppice.sources.stored_table import VersionedTable
from coppice.specs import CsvLayout
from tests.compare import assert_same_rows
from tests.made_up import CAPTURE_LINE, CONNECTION_FILES, VIEWING_FILES, write_csv_files

SESSION = ("Core", "1", "2", "3", "4", "tv", "left", "720p", "5", "drama", "True")
TWO_COLUMN_LAYOUT = CsvLayout(("a", "b"), has_header=True)


def pad_fields(*fields, width=11):
    return (*fields, *[None] * (width - len(fields)))


def collect_rejection_reasons(files_df):
    return {
        Path(file.path).name: file.problem
        for file in files_df.collect()
        if file.problem
    }


def test_viewing_csv_maps_columns_by_each_file_header(spark, tmp_path, caplog):
    input_dir = write_csv_files(tmp_path / "exports", VIEWING_FILES)
    df = ingest.read_viewing_csv(spark, input_dir, output=str(tmp_path / "out"))
    assert df.dtypes == [(name, "string") for name in VIEWING.columns]
    reversed_row = ("Max", "5", "4", "3", "2", "1", "NULL", " ", None, 'x, "y"', "no")
    edge_case_rows = [
        VIEWING.columns,
        pad_fields("Lite", "9"),
        pad_fields(),
        pad_fields("\t"),
        pad_fields("#Max", "1"),
        reversed_row,
    ]
    assert_same_rows(df.collect(), [SESSION] * 4 + edge_case_rows)

    rejections = collect_rejection_reasons(
        VersionedTable(spark, f"{tmp_path}/out/files").read()
    )
    assert rejections == {
        "file-5.csv": "header lacks quality",
        "file-6.csv": "header repeats age",
        "file-7.csv": "header lacks age",
        "file-8.csv": f"header lacks {', '.join(VIEWING.columns)}",
        "file-9.csv": f"header lacks {', '.join(VIEWING.columns)}",
        "file-10.csv": "only blank lines",
    }
    assert (
        f"rejected 6 file(s); each is listed with its problem in {tmp_path}/out/files"
        in caplog.text
    )
    assert all(
        f"{name}: {reason}" in caplog.text for name, reason in rejections.items()
    )


def test_reports_all_rejected_files_without_output_dir(spark, tmp_path, caplog):
    assert (
        ingest.read_viewing_csv(
            spark, write_csv_files(tmp_path, [["junk"]] * 25)
        ).count()
        == 0
    )
    assert (
        len(
            collect_rejection_reasons(
                VersionedTable(spark, caplog.records[0].args[1]).read()
            )
        )
        == 25
    )


@pytest.mark.parametrize("has_header", [True, False])
def test_ignores_any_number_of_extra_fields(spark, tmp_path, has_header):
    wide_line = "1,2" + "," * 21_000
    input_dir = write_csv_files(
        tmp_path, [["a,b", wide_line], ["", "a,b", wide_line], [wide_line]]
    )
    df = read_csv(spark, input_dir, CsvLayout(("a", "b"), has_header)).rows
    assert_same_rows(
        df.collect(), [("1", "2")] * 2 + [("a", "b")] * (0 if has_header else 2)
    )


@pytest.mark.parametrize("split_bytes", [40, 2**20])
def test_header_after_blank_lines_is_dropped_once_in_any_input_split(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = (
        [" "] * 50
        + ["b,a", "1,2", "b,a", '"b",a', "\t", "", "#3", r' 4,"x,\"y\"",z', '"",']
        + ["b,a"] * 20
    )
    result = read_csv(session, write_csv_files(tmp_path, [lines]), TWO_COLUMN_LAYOUT)
    expected = [
        ("2", "1"),
        (None, "\t"),
        (None, "#3"),
        ('x,"y"', " 4"),
        (None, None),
    ] + [("a", "b")] * 22
    assert result.n_rows == len(expected)
    assert_same_rows(result.rows.collect(), expected)


def test_connection_csv_maps_columns_by_position(spark, tmp_path):
    input_dir = write_csv_files(tmp_path / "captures", CONNECTION_FILES)
    df = ingest.read_connection_csv(spark, input_dir, output=str(tmp_path / "out"))
    assert df.collect().count(tuple(CAPTURE_LINE.split(","))) == 3
    assert_same_rows(
        df.select("duration", "service", "src_bytes", "label").distinct().collect(),
        [
            ("0", "web", "300", "benign"),
            ("0", 'a,"b"', "300", "benign"),
            ("0", "unknown", "2k", "benign"),
            ("0", "web", "300", None),
            ("0", "web", "-7", "flood"),
            *(pad_fields(first_field, width=4) for first_field in ("5", None, " \t")),
        ],
    )
    assert collect_rejection_reasons(
        VersionedTable(spark, f"{tmp_path}/out/files").read()
    ) == {
        "file-4.csv": "41 fields instead of 42",
        "file-5.csv": "43 fields instead of 42",
        "file-6.csv": "only blank lines",
    }


def test_large_file_is_partitioned_and_only_header_is_dropped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines = [line for i in range(400) for line in ("B,a", f"{i},x")]
    result = read_csv(session, write_csv_files(tmp_path, [lines]), TWO_COLUMN_LAYOUT)
    assert result.rows.rdd.getNumPartitions() > 5
    assert result.n_rows == 799
    assert_same_rows(
        result.rows.collect(), [("a", "B")] * 399 + [("x", str(i)) for i in range(400)]
    )


def test_random_fields_round_trip(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "'",
        "#",
        "x",
        "NULL",
        "é",
        "\U0001f600",
        "\\n",
        "\u2028",
        "\x85",
    ]
    widths = rng.choices(range(2, 6), k=3000)
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(width)]
        for width in widths
    ]

    def serialize_field(field):
        needs_quotes = "," in field or '"' in field or rng.random() < 0.3
        return '"' + field.replace('"', '\\"') + '"' if needs_quotes else field

    input_dir = write_csv_files(
        tmp_path,
        [["c,b,a", *(",".join(map(serialize_field, record)) for record in records)]],
    )
    layout = CsvLayout(("a", "b", "c"), has_header=True)
    expected = [
        [field or None for field in (record + [""])[2::-1]] for record in records
    ]
    assert_same_rows(read_csv(spark, input_dir, layout).rows.collect(), expected)
    audit = audit_lines(read_lines(spark, input_dir), layout).first()
    assert (audit.n_short, audit.n_long) == (
        sum(len(r) < 3 for r in records),
        sum(len(r) > 3 for r in records),
    )


def test_handles_gzip_bom_crlf_and_special_characters_in_paths(spark, tmp_path):
    nested_dir = tmp_path / "a=1" / "with space%20[x]"
    nested_dir.mkdir(parents=True)
    (nested_dir / "windows.csv").write_bytes("﻿a,b\r\n1,é\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\n2,3"))
    assert_same_rows(
        read_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT).rows.collect(),
        [("1", "é"), ("3", "2")],
    )


@pytest.mark.parametrize(
    "files", [[], [["x,y", "1,2"]]], ids=["no files", "all rejected"]
)
def test_directory_without_valid_files_returns_empty_dataframe(spark, tmp_path, files):
    result = read_csv(spark, write_csv_files(tmp_path, files), TWO_COLUMN_LAYOUT)
    assert (result.n_rows, result.rows.columns, result.rows.count()) == (
        0,
        ["a", "b"],
        0,
    )


def test_audit_counts_padded_and_truncated_records(spark, tmp_path):
    audit = ingest.audit_viewing_csv(
        spark, write_csv_files(tmp_path, VIEWING_FILES)
    ).collect()
    audit_by_file = {Path(file.path).name: file[1:] for file in audit}
    assert audit_by_file["file-1.csv"] == (True, 11, 11, 2, 8, 3, 1)
    assert audit_by_file["file-2.csv"] == (True, 12, 4, 2, 1, 0, 0)
    assert audit_by_file["file-10.csv"] == (False, None, 2, 2, 0, 0, 0)
    assert (
        sum(f.n_records for f in audit if f.accepted)
        == ingest.read_viewing_csv(spark, str(tmp_path)).count()
    )


def test_rescans_only_irregular_files(spark, tmp_path):
    for i in range(5):
        (tmp_path / f"usual {i}.csv").write_text("a,b\n1,2\n")
    (tmp_path / "late header.csv").write_text("\n\nb,a\n4,3\n\t\n")
    df = read_csv(spark, str(tmp_path), CsvLayout(("a", "b"), has_header=True)).rows
    assert Counter(df.collect()) == {("1", "2"): 5, ("3", "4"): 1, (None, "\t"): 1}
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan text")
    ]
    assert {scan.selectedPartitions().totalNumberOfFiles() for scan in scans} == {1}
