"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.schema import LOAN_COLUMNS, require_columns
from loanbook.storage import files

_LOAN_TEXT = dict.fromkeys(LOAN_COLUMNS, "string")

# The required columns of each table, with their types. Other columns are allowed.
TABLE_COLUMNS = {
    "raw_loans": {"source_pos": "bigint", **_LOAN_TEXT},
    "loan_updates": {
        "update_id": "bigint",
        "as_of_date": "date",
        "received_at": "timestamp",
        **_LOAN_TEXT,
    },
    "source_files": {
        "file_path": "string",
        "delivered_at": "timestamp",
        "file_bytes": "binary",
    },
    "source_manifest": {"file_path": "string", "pinned_sha256": "string"},
    "scenario_requests": {
        "request_id": "bigint",
        "scenario_id": "bigint",
        "submitted_at": "timestamp",
        "scenario_name": "string",
        "grade": "string",
        "addr_state": "string",
        "pd_multiplier": "double",
        "lgd": "double",
    },
    "stress_scenarios": {
        "scenario_key": "string",
        "scenario_name": "string",
        "pd_multiplier": "double",
    },
    "risk_policies": {
        "policy_key": "string",
        "snapshot_date": "date",
        "default_statuses": "array<string>",
        "non_default_statuses": "array<string>",
        "charged_off_statuses": "array<string>",
        "open_statuses": "array<string>",
        "fallback_lgd": "double",
        "pd_smoothing_observations": "int",
        "lgd_smoothing_exposure": "double",
    },
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def is_table_path(path: str) -> bool:
    """Check whether a user-supplied path refers to a Parquet table rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string, for streaming reads."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_COLUMNS[table].items())


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table, raising if the path does not exist or a required column is missing."""
    if not files.exists(spark, path):
        raise InvalidSource(f"{path} does not exist")
    df = spark.read.parquet(path)
    require_columns(df.columns, TABLE_COLUMNS[table])
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_extract_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the loan extract for a job that parses and stores every field.

    An extract with too few partitions for the cores is repartitioned in runs of consecutive rows.
    """
    records = read_parquet(spark, path, "raw_loans")
    cores = spark.sparkContext.defaultParallelism
    if 2 * records.rdd.getNumPartitions() > cores:
        return records
    return records.repartition(cores, F.shiftright("source_pos", 10))
