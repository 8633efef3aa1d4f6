"""Partitioned Parquet tables with incremental writes whose cost scales with the batch."""

import threading
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.session import checkpointed
from stayscope.sources import files
from stayscope.sources.tables import SUCCESS_MARKER_CONF, create_local_dataframe

ROWS_PER_TASK = 1_000_000
FOLDERS_PER_TASK = 10
FOLDER_TASKS_PER_CORE = 2

# A partition is compacted when its file count exceeds this value plus one per ``SMALL_FILE_BYTES``
# of data, so larger partitions are compacted less often.
SPARE_FILES = 4
SMALL_FILE_BYTES = 4 * 2**20

_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def _get_folder_parallelism(spark: SparkSession) -> int:
    return FOLDER_TASKS_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery tasks, as Spark's task per folder costs far more than the listing."""
    with _listing_lock:
        previous = spark.conf.get(_LISTING_TASKS)
        spark.conf.set(
            _LISTING_TASKS, min(int(previous), _get_folder_parallelism(spark))
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_TASKS, previous)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per ``key``, partitioned by a column that the key determines.

    Each batch reads only the partitions it affects. Writes are idempotent, even when retried after
    a failure at any point. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    key: Sequence[str]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None:
            return self._read(
                [self.path] if files.exists(self.spark, self.path) else []
            )
        return self._read(list(self._folders(partitions).values()))

    def append_new(self, df: DataFrame) -> list:
        """Append rows with new keys and return the partition values of all input rows."""
        self.restore()
        row_counts, existing_df = self._append_missing(df)
        self._compact(row_counts, existing_df)
        return list(row_counts)

    def append(self, df: DataFrame) -> None:
        """Append materialized rows. The caller must restore the table and check the keys are new."""
        if row_counts := self._sizes(df):
            existing_df = self.read(row_counts)
            self._append(df.select(*self._columns()), row_counts)
            self._compact(row_counts, existing_df)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.restore()
        df = checkpointed(df.select(*self._columns()))
        row_counts = self._sizes(df)
        if self._folders(row_counts):
            unchanged_df = self.read(row_counts).join(df, list(self.key), "left_anti")
            self._rewrite(df.unionByName(unchanged_df), len(row_counts))
        elif row_counts:
            self._append(df, row_counts)

    def restore(self) -> None:
        """Recover rows from staging after an interrupted partition overwrite."""
        if files.is_write_complete(self.spark, self._staging):
            self._append_missing(
                self.spark.read.schema(self.schema).parquet(self._staging)
            )
            self._clear_staging()

    @property
    def _staging(self) -> str:
        # Parquet readers skip folders whose name starts with an underscore.
        return f"{self.path}/_staging/rows"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folders(self, partitions: Iterable) -> dict:
        """Map partition values to their folders, omitting partitions that do not exist."""
        existing = {
            unquote(name): name for name in files.list_folder(self.spark, self.path)
        }
        targets = {
            value: f"{self.partition_by}={value or _EMPTY_VALUE}"
            for value in partitions
        }
        return {
            value: f"{self.path}/{existing[name]}"
            for value, name in targets.items()
            if name in existing
        }

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with _limit_listing_parallelism(self.spark):
            return reader.parquet(*folders).select(*self._columns())

    def _sizes(self, df: DataFrame) -> dict:
        return dict(df.groupBy(self.partition_by).count().collect())

    def _append_missing(self, df: DataFrame) -> tuple[dict, DataFrame]:
        """Append new keys; return input row counts by partition and those partitions' prior rows."""
        df = checkpointed(df.select(*self._columns()))
        row_counts = self._sizes(df)
        existing_df = self.read(row_counts)
        if row_counts:
            self._append(
                df.join(existing_df.select(*self.key), list(self.key), "left_anti"),
                row_counts,
            )
        return row_counts, existing_df

    def _append(self, df: DataFrame, row_counts: dict) -> None:
        self._writer(self._spread(df, row_counts)).mode("append").parquet(self.path)

    def _spread(self, df: DataFrame, row_counts: dict) -> DataFrame:
        """Repartition based on both row count and partition count, since opening files is slow."""
        row_tasks = 1 + sum(row_counts.values()) // ROWS_PER_TASK
        folder_tasks = min(
            1 + len(row_counts) // FOLDERS_PER_TASK, _get_folder_parallelism(self.spark)
        )
        if row_tasks >= folder_tasks:
            return df.repartitionByRange(row_tasks, self.partition_by, *self.key)
        large_partitions = [
            value for value, count in row_counts.items() if count > ROWS_PER_TASK
        ]
        salt = F.pmod(F.xxhash64(*self.key), F.lit(row_tasks))
        salt = F.when(F.col(self.partition_by).isin(large_partitions), salt)
        return df.repartition(folder_tasks, self.partition_by, salt)

    def _compact(self, partitions: Iterable, existing_df: DataFrame) -> None:
        """Compact fragmented partitions, checking only those that already had many files."""
        file_counts = Counter(
            unquote(path.split("/")[-2]) for path in existing_df.inputFiles()
        )
        fragmented = []
        for value, folder in self._folders(partitions).items():
            if file_counts[folder.rpartition("/")[2]] >= SPARE_FILES:
                num_files, total_bytes = files.count_and_size(self.spark, folder)
                if num_files > SPARE_FILES + total_bytes / SMALL_FILE_BYTES:
                    fragmented.append(value)
        if fragmented:
            self._rewrite(self.read(fragmented), len(fragmented))

    def _rewrite(self, df: DataFrame, num_partitions: int) -> None:
        """Overwrite whole partitions via a staged copy, since Spark deletes the old files first."""
        rebalanced_df = df.hint("rebalance", self.partition_by)
        rebalanced_df.write.option(SUCCESS_MARKER_CONF, "true").parquet(
            self._staging, mode="overwrite"
        )
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging)
        if num_partitions > FOLDERS_PER_TASK * len(staged_df.inputFiles()):
            staged_df = self._spread(staged_df, self._sizes(staged_df))
        self._writer(staged_df).mode("overwrite").parquet(self.path)
        self._clear_staging()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition_by
        )

    def _clear_staging(self) -> None:
        self._read([]).write.option(SUCCESS_MARKER_CONF, "false").parquet(
            self._staging, mode="overwrite"
        )
