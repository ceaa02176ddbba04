"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.errors import MissingOutput
from loanbook.functions.columns import or_zero
from loanbook.operators.joins import broadcast_if_small
from loanbook.storage import files
from loanbook.storage.store import Store, Version

BUCKETS_SETTING = "spark.loanbook.keyBuckets"
_VERSION_COLUMN = "written_in_version"
_BUCKET_COLUMN = "key_bucket"


@dataclass
class _BucketLayout:
    """The table schema and each bucket's folders: a base snapshot followed by its deltas in order."""

    schema: dict
    folders: list[list[str]]


class KeyedTable:
    """A versioned table in which writing a key replaces all existing rows for that key.

    Rows are hash-bucketed and sorted by key within each file. A batch reads only the buckets that
    contain its keys and writes only a delta. Each bucket is compacted independently once it has
    ``compact_after`` deltas. The bucket count is fixed on the first write from
    ``spark.loanbook.keyBuckets``, which defaults to one per core.
    """

    def __init__(
        self, store: Store, name: str, key: str, compact_after: int = 50
    ) -> None:
        self._store = store
        self._name = name
        self._key = key
        self._compact_after = compact_after

    def replace(self, version: Version, df: DataFrame) -> DataFrame:
        """Write a full snapshot of the table and read it back from storage."""
        return self._commit(version, self._new_layout(df), self._name, df)

    def upsert(self, version: Version, df: DataFrame) -> DataFrame:
        """Upsert rows by key and read the written rows back from storage."""
        layout = self._stored_layout() or self._new_layout(df)
        to_compact = [
            i
            for i, folders in enumerate(layout.folders)
            if len(folders) > self._compact_after
        ]
        if to_compact:
            current_df = self._current(layout, to_compact)
            for bucket in to_compact:
                layout.folders[bucket] = []
            self._write(version, layout, self._name, current_df)
        return self._commit(version, layout, f"{self._name}_changes", df)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        layout = self._layout()
        return self._current(layout, range(len(layout.folders))).drop(_VERSION_COLUMN)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up current rows by key. Small key sets are broadcast to avoid shuffling the buckets."""
        layout, key = self._layout(), F.col(self._key)
        lookup_keys = broadcast_if_small(keys_df.select(key).distinct())
        bucket_set = F.collect_set(self._bucket(layout))
        buckets, *key_range = lookup_keys.agg(
            bucket_set, F.min(key), F.max(key)
        ).first()
        df = self._read(
            layout, [folder for bucket in buckets for folder in layout.folders[bucket]]
        )
        df = df.filter(key.between(*map(F.lit, key_range))).join(
            lookup_keys, self._key, "left_semi"
        )
        version_window = Window.partitionBy(key).orderBy(F.desc(_VERSION_COLUMN))
        ranked_df = df.withColumn("_age", F.rank().over(version_window))
        return ranked_df.filter(F.col("_age") == 1).drop("_age", _VERSION_COLUMN)

    def _bucket(self, layout: _BucketLayout) -> Column:
        return F.pmod(F.hash(self._key), F.lit(len(layout.folders)))

    def _new_layout(self, df: DataFrame) -> _BucketLayout:
        spark = self._store.spark
        num_buckets = int(
            spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
        )
        schema = StructType([*df.schema]).add(_VERSION_COLUMN, "long")
        return _BucketLayout(schema.jsonValue(), [[] for _ in range(num_buckets)])

    def _stored_layout(self) -> _BucketLayout | None:
        manifest = f"{self._name}.json"
        for version in reversed(self._store.versions()):
            if version.holds(manifest):
                return _BucketLayout(
                    **json.loads(
                        files.read_text_file(self._store.spark, version.path(manifest))
                    )
                )
        return None

    def _layout(self) -> _BucketLayout:
        if layout := self._stored_layout():
            return layout
        raise MissingOutput(
            f"no {self._name} table has been stored in {self._store.root}"
        )

    def _commit(
        self, version: Version, layout: _BucketLayout, table: str, df: DataFrame
    ) -> DataFrame:
        spark = self._store.spark
        version_number = F.lit(version.number).cast("long")
        self._write(
            version, layout, table, df.withColumn(_VERSION_COLUMN, version_number)
        )
        files.write_text_file(
            spark, version.path(f"{self._name}.json"), json.dumps(asdict(layout))
        )
        return (
            spark.read.schema(df.schema)
            .parquet(version.path(table))
            .drop(_BUCKET_COLUMN)
        )

    def _write(
        self, version: Version, layout: _BucketLayout, table: str, df: DataFrame
    ) -> None:
        """Write sorted files for each non-empty bucket and add its folder to the layout.

        Spark splits large buckets across tasks and files, so per-task sorts stay bounded in size.
        """
        path = version.path(table)
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(layout)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed.sortWithinPartitions(_BUCKET_COLUMN, self._key).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(path)
        for name in files.list_names(self._store.spark, path):
            if name.startswith(f"{_BUCKET_COLUMN}="):
                folder = f"{path}/{name}".removeprefix(f"{self._store.root}/")
                layout.folders[int(name.partition("=")[2])].append(folder)

    def _read(self, layout: _BucketLayout, folders: Iterable[str]) -> DataFrame:
        reader = self._store.spark.read.schema(StructType.fromJson(layout.schema))
        return reader.parquet(*[f"{self._store.root}/{folder}" for folder in folders])

    def _current(self, layout: _BucketLayout, buckets: Iterable[int]) -> DataFrame:
        """Return the rows in the given buckets that no later version has superseded.

        Superseded rows are identified from the keys alone and marked in deletion vectors, with one
        bit per row position in each file. These can still be broadcast when the changed keys are
        far too large to, which avoids shuffling the full rows.
        """
        bucket_folders = [layout.folders[bucket] for bucket in buckets]
        df = self._read(
            layout, [folder for folders in bucket_folders for folder in folders]
        )
        delta_folders = [folder for folders in bucket_folders for folder in folders[1:]]
        if not delta_folders:
            return df
        delta_df = self._read(layout, delta_folders)
        max_versions = delta_df.groupBy(self._key).agg(
            F.max(_VERSION_COLUMN).alias("_newest")
        )
        row_index = F.col("_metadata.row_index")
        position_columns = {
            "_file": F.xxhash64("_metadata.file_path"),
            "_run": F.shiftright(row_index, 6),
            "_bit": F.call_function(
                "shiftleft", F.lit(1).cast("long"), (row_index % 64).cast("int")
            ),
        }
        df = df.withColumns(position_columns)
        superseded = df.join(max_versions, self._key).filter(
            F.col(_VERSION_COLUMN) < F.col("_newest")
        )
        superseded = superseded.groupBy("_file", "_run").agg(
            F.bit_or("_bit").alias("_replaced")
        )
        return (
            df.join(broadcast_if_small(superseded), ["_file", "_run"], "left")
            .filter(or_zero(F.col("_replaced")).bitwiseAND(F.col("_bit")) == 0)
            .select(self._key, *delta_df.drop(self._key).columns)
        )
