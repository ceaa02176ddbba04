"""Test CSV parsing and validation on synthetic files, with Python's CSV reader as the reference."""

import csv
import gzip
import hashlib
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.schema import LOAN_COLUMNS
from loanbook.sources import deliveries, validation
from loanbook.sources.deliveries import (
    FolderDeliveries,
    TableDeliveries,
    parse_loan_records,
)
from loanbook.sources.large_csv import CsvScan, read_extract
from loanbook.warehouse.intake import RawLoanTable
from tests.builders import (
    to_csv_bytes,
    make_table_deliveries,
    make_delivery,
    make_dataframe,
    make_loan,
    make_six_loans,
)
from tests.compare import assert_same_rows, index_by_key

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def make_edge_case_csv(seed, num_records=150):
    """Build a CSV with embedded quotes, commas and newlines, and notes that resemble records."""
    rng = random.Random(seed)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        '",',
        ',"',
        " ",
        "\\",
        "é里",
        "word",
        "1,2,3\n",
    ]
    columns = rng.sample([*LOAN_COLUMNS, "note"], len(LOAN_COLUMNS) + 1)
    rows = [
        {
            **make_loan(id=f"{seed}-{index}"),
            "purpose": "".join(rng.choices(fragments, k=rng.randint(0, 3))),
            "note": rng.choice(
                [None, "line\n" * 300, "".join(rng.choices(fragments, k=40))]
            ),
        }
        for index in range(num_records)
    ]
    content = to_csv_bytes(rows, columns, lineterminator=rng.choice(["\n", "\r\n"]))
    malformed_rows = (
        b'\n\r\n,,,\nshort\n5" disk,stray " quotes,"closed"late\n'
        + b"x," * 40
        + b"last"
    )
    return BYTE_ORDER_MARK * (seed % 2) + content + malformed_rows


def parse_reference_csv(content):
    header, *rows = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    column_indices = [
        [name.strip() for name in header].index(name) for name in LOAN_COLUMNS
    ]
    return [
        tuple(row[i] or None if i < len(row) else None for i in column_indices)
        for row in rows
    ]


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("kept_in", ["table", "folder"])
def test_each_delivery_is_parsed_with_its_own_header(
    spark, tmp_path, configure, kept_in
):
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    contents = {f"{seed}.csv": make_edge_case_csv(seed) for seed in range(4)}
    if kept_in == "table":
        files = make_table_deliveries(
            spark, *[make_delivery(*file) for file in contents.items()]
        )
    else:
        files = FolderDeliveries(spark, write_files(tmp_path, contents))
    assert sorted(files.records().collect()) == [
        (name, record_number, *row)
        for name, content in contents.items()
        for record_number, row in enumerate(parse_reference_csv(content), 1)
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "hi", twice\n' * 100_000
    files_df = make_dataframe(
        spark,
        "source_files",
        [make_delivery("long.csv", to_csv_bytes([make_loan(purpose=text)]))],
    )
    assert [row.purpose for row in parse_loan_records(files_df).collect()] == [text]


@pytest.mark.usefixtures("many_partitions")
def test_large_delivery_is_split_across_partitions(spark):
    content = to_csv_bytes(
        [make_loan(id=n, purpose="x" * 500) for n in range(1, 8_001)]
    )
    files_df = make_dataframe(
        spark, "source_files", [make_delivery("large.csv", content)]
    )
    records_df = TableDeliveries(files_df, spread=True).records()
    rows = records_df.select(
        "record_number", "id", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n, str(n)) for n in range(1, 8_001)]
    assert len({row.task for row in rows}) > 2


def test_corrupt_files_do_not_affect_valid_files(spark):
    # Intentionally corrupt: invalid UTF-8 bytes and an unterminated quote.
    valid_csv = to_csv_bytes([make_loan()])
    contents = {
        "good": valid_csv,
        "bytes": valid_csv + b"\xff\xfe,\xc3",
        "quote": valid_csv + b'"a\nb',
        "junk": b"\xff",
    }
    files_df = make_dataframe(
        spark, "source_files", [make_delivery(*file) for file in contents.items()]
    )
    results = index_by_key(validation.validate_deliveries(files_df), "file_path")
    assert [results[name].valid for name in contents] == [True, True, True, False]
    assert parse_loan_records(files_df).filter("file_path = 'good'").count() == 1


@pytest.mark.parametrize("block_bytes", [700, 5_000, 10**7])
def test_large_extract_parsing_is_independent_of_block_size(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.maxPartitionNum", 12)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    contents = {
        "a b.csv": make_edge_case_csv(1),
        "a+c.csv": to_csv_bytes([]),
        "é/z.csv": make_edge_case_csv(2),
    }
    rows = read_extract(spark, [write_files(tmp_path, contents)]).collect()
    expected = [
        row for content in contents.values() for row in parse_reference_csv(content)
    ]
    assert sorted(rows) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]


def test_block_size_change_between_passes_preserves_all_records(
    spark, tmp_path, configure
):
    records_df = read_extract(
        spark, [write_files(tmp_path, {"loans.csv": make_edge_case_csv(1)})]
    )
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    assert [row[1:] for row in sorted(records_df.collect())] == parse_reference_csv(
        make_edge_case_csv(1)
    )


def test_reads_gzip_compressed_extract(spark, tmp_path):
    folder = write_files(
        tmp_path, {"loans.csv.gz": gzip.compress(make_edge_case_csv(3))}
    )
    rows = sorted(read_extract(spark, [folder]).collect())
    assert [row[1:] for row in rows] == parse_reference_csv(make_edge_case_csv(3))
    result = validation.validate_paths(spark, [folder], deep=True).first()
    assert (result.valid, result.row_count) == (True, len(rows) - 1)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (to_csv_bytes([make_loan()], LOAN_COLUMNS[1:]), "lacks id"),
        (b"", "no CSV header"),
    ],
)
def test_extract_missing_required_columns_raises(spark, tmp_path, content, complaint):
    with pytest.raises(InvalidSource, match=complaint):
        read_extract(spark, [write_files(tmp_path, {"loans.csv": content})])


def test_missing_extract_raises(spark, tmp_path):
    with pytest.raises(InvalidSource, match="no such source"):
        read_extract(spark, [str(tmp_path / "absent.csv")])


@pytest.mark.parametrize("block_bytes", [6_000, 10**7])
def test_unreadable_files_are_reported_without_blocking_valid_files(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    # All files except the first are intentionally corrupt.
    contents = {
        "good.csv": to_csv_bytes([make_loan(purpose="line\n" * 1_900)] * 3),
        "quote.csv": to_csv_bytes([make_loan()]) + b'"' + b"text\n" * 2_001,
        "line.csv": to_csv_bytes([make_loan()]) + b"x" * 10_001,
        "header.csv": b'"' + b"text\n" * 4_000,
        "broken.csv.gz": b"not compressed",
    }
    folder = write_files(tmp_path / "inbox", contents)
    results_df = validation.validate_paths(
        spark, [folder], deep=True, max_record_bytes=10_000
    )
    results_by_name = {
        row.file_path.rpartition("/")[2]: row for row in results_df.collect()
    }
    assert {
        name: (row.row_count, bool(row.error)) for name, row in results_by_name.items()
    } == {
        **dict.fromkeys(contents, (None, True)),
        "good.csv": (3, False),
    }
    table = RawLoanTable(spark, str(tmp_path / "raw"))
    table.ingest(FolderDeliveries(spark, folder, max_record_bytes=10_000))
    assert [row.file_path for row in table.records().collect()] == ["good.csv"] * 3
    errors = dict(table.rejected().select("file_path", "error").collect())
    assert (
        errors.keys() == contents.keys() - {"good.csv"}
        and "not closed" in errors["quote.csv"]
    )


def test_folder_and_table_sources_match_on_edge_case_files(spark, tmp_path):
    valid_csv = to_csv_bytes([make_loan(), make_loan()])
    contents = {
        **dict.fromkeys(
            ["_late.csv", ".dot.csv", "_desk/a[1].csv", "50%25 {*}?.csv"], valid_csv
        ),
        "long.csv": b"\r\n\n"
        + to_csv_bytes([make_loan()], ["x\n" * 99, "y" * 5_000_000, *LOAN_COLUMNS]),
        "unclosed.csv": valid_csv + b'"never\nclosed\n',
        "_junk.csv": b"junk",
    }
    folder = write_files(
        tmp_path, {**contents, "_SUCCESS": b"", ".good.csv.crc": b"crc"}
    )
    files_df = make_dataframe(
        spark, "source_files", [make_delivery(*file) for file in contents.items()]
    )
    table_entries_df = TableDeliveries(files_df).entries()
    assert table_entries_df.count() == len(contents) + 12
    assert_same_rows(
        FolderDeliveries(spark, folder).entries().select(table_entries_df.columns),
        table_entries_df,
    )
    relative_path = F.substring_index("file_path", f"{tmp_path.name}/", -1)
    for paths in ([folder], [f"{folder}/{name}" for name in contents]):
        results_df = validation.validate_paths(spark, paths, deep=True).withColumn(
            "file_path", relative_path
        )
        assert_same_rows(results_df, validation.validate_deliveries(files_df))


def test_incremental_ingest_parses_only_new_files(spark, tmp_path, monkeypatch):
    def spy_csv_scan(files_df, limit):
        scanned_paths.append([row.file_path for row in files_df.collect()])
        return CsvScan(files_df, limit)

    scanned_paths = []
    table = RawLoanTable(spark, str(tmp_path / "raw"))
    monkeypatch.setattr(deliveries, "CsvScan", spy_csv_scan)
    for name in ("a.csv", "b.csv"):
        folder = write_files(
            tmp_path / "inbox", {name: to_csv_bytes([make_loan()]), "junk.csv": b"junk"}
        )
        table.ingest(FolderDeliveries(spark, folder))
    assert scanned_paths == [["a.csv"], ["b.csv"]] and table.records().count() == 2


@pytest.fixture
def inbox(tmp_path):
    contents = {
        "desk 1/six (é).csv": BYTE_ORDER_MARK
        + to_csv_bytes(make_six_loans())
        + b",,\n\n",
        "lacking.csv": to_csv_bytes([make_loan()], [*LOAN_COLUMNS[2:], "ID"]),
        "empty.csv": b"",
    }
    return write_files(tmp_path / "inbox", contents), contents


@pytest.mark.parametrize("deep", [False, True])
def test_validate_paths_reports_each_file(spark, inbox, deep):
    folder, contents = inbox
    results_df = validation.validate_paths(
        spark, [folder, f"{folder}/absent.csv"], deep
    )
    reports = [json.loads(row.json) for row in validation.as_json(results_df).collect()]
    reports_by_name = {
        report.pop("file_path").rpartition("inbox/")[2]: report for report in reports
    }
    valid_csv = contents["desk 1/six (é).csv"]
    assert reports_by_name["desk 1/six (é).csv"] == {
        "file_exists": True,
        "valid": True,
        "file_size_bytes": len(valid_csv),
        "column_count": 23,
        "required_column_count": 23,
        "missing_columns": [],
        "row_count": 6 if deep else None,
        "sha256": hashlib.sha256(valid_csv).hexdigest() if deep else None,
        "error": None,
    }
    assert reports_by_name["lacking.csv"]["missing_columns"] == ["id", "loan_amnt"]
    assert reports_by_name["empty.csv"]["error"] == "the file is empty"
    assert reports_by_name["absent.csv"]["missing_columns"] == sorted(LOAN_COLUMNS)
    assert not reports_by_name["absent.csv"]["file_exists"]
    with pytest.raises(
        InvalidSource, match=r"3 in all.*absent.csv.*empty.csv.*lacking.csv"
    ):
        validation.require_valid(results_df)


def test_header_only_validation_leaves_row_count_and_checksum_null(spark):
    files_df = make_dataframe(
        spark,
        "source_files",
        [make_delivery("six.csv", to_csv_bytes(make_six_loans()))],
    )
    result = validation.validate_deliveries(files_df, deep=False).first()
    assert (result.valid, result.row_count, result.sha256) == (True, None, None)


def test_checksum_mismatch_is_reported(spark, inbox):
    folder, _ = inbox
    checksums = {
        "empty.csv": hashlib.sha256(b"").hexdigest().upper(),
        "lacking.csv": "00",
        "late": "00",
    }
    manifest_rows = [
        {"file_path": path, "pinned_sha256": checksum}
        for path, checksum in checksums.items()
    ]
    results_df = validation.verify_folder(
        spark, folder, make_dataframe(spark, "source_manifest", manifest_rows)
    )
    assert dict(results_df.select("file_path", "verdict").collect()) == {
        "empty.csv": "match",
        "lacking.csv": "mismatch",
        "late": "missing",
        "desk 1/six (é).csv": "unlisted",
    }
    with pytest.raises(InvalidSource, match=r"mismatch \(1 in all\): lacking.csv"):
        validation.require_matching_checksums(results_df)


def test_folder_ingest_is_idempotent_and_loads_corrected_files(spark, tmp_path, inbox):
    folder, contents = inbox
    files = FolderDeliveries(spark, folder)
    assert dict(files.describe().select("file_path", "sha256").collect()) == {
        name: hashlib.sha256(content).hexdigest() for name, content in contents.items()
    }

    table = RawLoanTable(spark, str(tmp_path / "raw"))
    table.ingest(files)
    table.ingest(files)
    assert table.records().count() == 7
    assert dict(table.rejected().drop("error").collect()) == {
        "lacking.csv": ["id", "loan_amnt"],
        "empty.csv": sorted(LOAN_COLUMNS),
    }

    write_files(
        tmp_path / "inbox", {"lacking.csv": to_csv_bytes([make_loan(id="late")])}
    )
    table.ingest(FolderDeliveries(spark, folder))
    ids_by_row_number = dict(
        table.as_extract().select("source_row_number", "id").collect()
    )
    assert ids_by_row_number == {**{n: str(n) for n in range(1, 7)}, 7: None, 8: "late"}


def test_ingest_replaces_changed_files_and_retains_others_unless_disabled(
    spark, tmp_path
):
    def ingest_and_get_ids(keep_others=True, **ids_by_file):
        loans = {
            name: [make_loan(id=loan_id) for loan_id in loan_ids]
            for name, loan_ids in ids_by_file.items()
        }
        files = [
            make_delivery(name, to_csv_bytes(records))
            for name, records in loans.items()
        ]
        table.ingest(make_table_deliveries(spark, *files), keep_others)
        return "".join(sorted(row.id for row in table.records().collect()))

    table = RawLoanTable(spark, str(tmp_path))
    assert ingest_and_get_ids(a="12", b="3", c="4") == "1234"
    assert ingest_and_get_ids(a="5", c="") == "35"
    assert ingest_and_get_ids(b="3", keep_others=False) == "3"
