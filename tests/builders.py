"""Builders for small test inputs. All loans, files and requests are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.fact import classify_loans
from loanbook.schema import LOAN_COLUMNS
from loanbook.sources.deliveries import TableDeliveries
from loanbook.sources.tables import TABLE_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_EXTRA_COLUMNS = {
    "raw_loans": dict.fromkeys(
        ("home_ownership", "emp_title", "borrower_note"), "string"
    )
}


def make_loan(
    status: str | None = "Fully Paid", funded: float = 1000, **fields: object
) -> dict:
    """Build a matured grade-B loan as strings; payments reconcile unless ``fields`` override them."""
    is_repaid = status is not None and status.endswith("Fully Paid")
    is_closed = is_repaid or (status is not None and status.endswith("Charged Off"))
    principal = fields.pop("principal", funded if is_repaid else funded * 0.4)
    interest = fields.pop("interest", 100)
    late_fees = fields.pop("late_fees", 0)
    recovered = fields.pop("recovered", 0)
    record = {
        "id": None,
        "loan_amnt": funded,
        "funded_amnt": funded,
        "out_prncp": 0 if is_closed else round(funded - principal, 6),
        "term": " 36 months",
        "int_rate": 12.5,
        "grade": "B",
        "sub_grade": "B2",
        "annual_inc": 60_000,
        "issue_d": "Mar-2012",
        "loan_status": status,
        "purpose": "car",
        "dti": 15,
        "addr_state": "AA",
        "earliest_cr_line": "May-2001",
        "total_pymnt": round(principal + interest + late_fees + recovered, 6),
        "total_rec_prncp": principal,
        "total_rec_int": interest,
        "total_rec_late_fee": late_fees,
        "recoveries": recovered,
        "collection_recovery_fee": 0,
        "last_pymnt_d": "Mar-2014",
        "last_credit_pull_d": "Apr-2019",
        **fields,
    }
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def update(update_id: int, as_of: str, record: dict, delay_days: int = 0) -> dict:
    """Build a feed row received at 23:30 UTC, ``delay_days`` after its as-of date."""
    as_of_date = date.fromisoformat(as_of)
    received_at = datetime.combine(
        as_of_date + timedelta(delay_days), time(23, 30), UTC
    )
    return {
        "update_id": update_id,
        "as_of_date": as_of_date,
        "received_at": received_at,
        **record,
    }


def make_request(
    request_id: int, scenario_id: int, multiplier: float | None, **fields: object
) -> dict:
    submitted_at = datetime(2019, 5, 1, tzinfo=UTC) + timedelta(
        hours=fields.pop("hour", request_id)
    )
    metadata = {
        "request_id": request_id,
        "scenario_id": scenario_id,
        "submitted_at": submitted_at,
    }
    return {**metadata, "pd_multiplier": multiplier, **fields}


def make_delivery(path: str, content: bytes, day: int = 1) -> dict:
    delivered_at = datetime(2019, 4, day, tzinfo=UTC)
    return {"file_path": path, "delivered_at": delivered_at, "file_bytes": content}


def to_csv_bytes(
    records: Iterable[dict], columns: Sequence[str] = LOAN_COLUMNS, **dialect
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(columns)
    writer.writerows(
        [record.get(name.strip()) for name in columns] for record in records
    )
    return buffer.getvalue().encode()


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table in the named table's schema; ``source_pos`` defaults to 10, 20, etc."""
    columns = {**TABLE_COLUMNS[table], **_EXTRA_COLUMNS.get(table, {})}
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    indexed_rows = [
        {"source_pos": 10 * row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(indexed_rows, schema)


def make_dataframe(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_classified_loans(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    return classify_loans(
        make_dataframe(spark, "raw_loans", records), keep=["source_pos"]
    )


def make_table_deliveries(spark: SparkSession, *files: dict) -> TableDeliveries:
    return TableDeliveries(make_dataframe(spark, "source_files", files))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_stream_file(folder: Path, table: str, rows: Sequence[dict]) -> str:
    """Add one Parquet file to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(folder.iterdir()))
    pq.write_table(
        make_arrow_table(table, rows), folder / f"part-{part_number}.parquet"
    )
    return str(folder)


def make_six_loans() -> list[dict]:
    """Build a portfolio small enough to verify by hand: four resolved, three matured, three open."""
    columns = "id grade term issue_d int_rate purpose principal interest".split()
    rows = [
        (
            "Fully Paid",
            10_000,
            1,
            "A",
            36,
            "Jan-2012",
            8.5,
            "credit_card",
            10_000,
            1_200,
        ),
        (
            "Charged Off",
            15_000,
            2,
            "C",
            36,
            "Jun-2013",
            14,
            "debt_consolidation",
            6_000,
            1_500,
        ),
        (
            "Fully Paid",
            20_000,
            3,
            "D",
            60,
            "Jan-2014",
            18,
            "home_improvement",
            20_000,
            4_000,
        ),
        ("Current", 12_000, 4, "B", 36, "Jan-2018", 11, "credit_card", 4_000, 1_000),
        (
            "Late (31-120 days)",
            8_000,
            5,
            "C",
            36,
            "Mar-2013",
            16,
            "small_business",
            2_000,
            500,
        ),
        (
            "Default",
            25_000,
            6,
            "E",
            60,
            "Jan-2012",
            21,
            "debt_consolidation",
            10_000,
            3_000,
        ),
    ]
    collection_fields = {
        "late_fees": 50,
        "recovered": 450,
        "collection_recovery_fee": 50,
    }
    return [
        make_loan(
            status,
            funded,
            **dict(zip(columns, rest)),
            **(collection_fields if rest[0] == 2 else {}),
        )
        for status, funded, *rest in rows
    ]
