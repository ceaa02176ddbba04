"""Versioned Parquet storage with atomic multi-table commits.

Each run writes its tables to a unique folder and then adds a commit marker to ``_commits``. Readers
see only committed versions, so a run that fails partway is never visible and can be retried.
Nothing is overwritten or renamed, which makes this safe on object stores too.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.errors import MissingOutput
from loanbook.policy import Policy
from loanbook.storage import files

_POLICY_FILE = "policy.json"


@dataclass(frozen=True)
class Version:
    """The output folder of a single build or batch."""

    store: "Store"
    number: int
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def holds(self, table: str) -> bool:
        return files.exists(self.store.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.store.read(table, [self])

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back from storage, so downstream steps do not recompute it."""
        df.write.parquet(self.path(table))
        self.store.schemas[table] = df.schema
        return self.read(table)

    def write_policy(self, policy: Policy) -> None:
        """Save the policy used to compute this version's results."""
        files.write_text_file(
            self.store.spark, self.path(_POLICY_FILE), json.dumps(policy.to_mapping())
        )

    def read_policy(self) -> Policy:
        policy_json = files.read_text_file(self.store.spark, self.path(_POLICY_FILE))
        return Policy.from_mapping(json.loads(policy_json))


class Store:
    """The committed versions under a root folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, StructType] = {}
        self._listed: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if self._listed is not None:
            return self._listed
        folders: dict[int, str] = {}
        for name in files.list_names(self.spark, f"{self.root}/_commits"):
            folders.setdefault(int(name.partition("-")[0]), f"{self.root}/{name}")
        return [
            Version(self, number, folder) for number, folder in sorted(folders.items())
        ]

    def is_empty(self) -> bool:
        return not self.versions()

    def has(self, number: int) -> bool:
        return any(version.number == number for version in self.versions())

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise MissingOutput(f"nothing has been stored in {self.root}")
        return versions[-1]

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Open a version (the next one by default) and commit it if the context exits without error."""
        # There is only one writer, so the version listing can be cached for the whole write.
        self._listed = self.versions()
        try:
            if number is None:
                number = 0 if self.is_empty() else self.latest().number + 1
            name = files.unique_name(f"{number:08d}")
            yield Version(self, number, f"{self.root}/{name}")
        finally:
            self._listed = None
        files.write_text_file(self.spark, f"{self.root}/_commits/{name}")

    def write_once(self, table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, computing and writing it first if the store is empty."""
        if self.is_empty():
            with self.new_version() as version:
                version.write(table, compute())
        return self.latest().read(table)

    def read(self, table: str, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the rows written to a table by the given versions (all versions by default)."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise MissingOutput(f"no {table} table has been stored in {self.root}")
        reader = self.spark.read
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        return reader.parquet(*(version.path(table) for version in versions))
