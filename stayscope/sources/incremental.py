"""Parquet tables updated in atomic batches, so readers never see a partial write."""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.sources import files
from stayscope.sources.tables import SUCCESS_MARKER_CONF, create_local_dataframe


def keep_latest_per_key(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``BatchTable`` merge function that keeps each key's row from its latest batch."""

    def merge(df: DataFrame) -> DataFrame:
        # A key has at most one row in each of the few batches since the last snapshot.
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.desc("batch_no"))
        )
        return df.withColumn("batch_no", row_number).filter("batch_no = 1")

    return merge


class _TablePart(NamedTuple):
    path: str
    number: int
    kind: str
    batch: str


@dataclass(frozen=True)
class BatchTable:
    """A table whose rows are upserted in atomic, named batches.

    Each batch writes only its own rows, one per key, to a folder that is committed once Spark adds
    the ``_SUCCESS`` marker. Readers never see a partial batch, and files are never rewritten.
    ``merge`` combines rows from several batches, tagged with an increasing ``batch_no``, into the
    current state. Every ``snapshot_every``-th batch writes a full snapshot, which limits the
    folders scanned per read; data files of older batches may then be expired. Without ``merge``,
    the table is append-only. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 20

    def read(self) -> DataFrame:
        parts = list(self._live_parts())
        df = self._stored(parts)
        return (self.merge(df) if self.merge and len(parts) > 1 else df).select(
            *self._columns()
        )

    def applied(self, batch_ids: Collection[str]) -> list[str]:
        """Return the subset of ``batch_ids`` that has already been committed."""
        attempts = [part for part in self._attempts() if part.batch in batch_ids]
        return [
            part.batch
            for part in attempts
            if files.is_write_complete(self.spark, part.path)
        ]

    def apply(self, df: DataFrame, batch_id: str | int | None = None) -> bool:
        """Commit a batch and return True, or return False if ``batch_id`` is already committed."""
        name = uuid.uuid4().hex if batch_id is None else str(batch_id)
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(f"a batch name must be fit to name a folder: {name!r}")
        if self.applied([name]):
            return False
        batch_no = 1 + next((part.number for part in self._live_parts()), 0)
        kind = (
            "snapshot"
            if self.merge and batch_no % self.snapshot_every == 0
            else "changes"
        )
        output_cols = [*self._columns(), F.lit(batch_no).alias("batch_no")]
        if kind == "snapshot":
            df = self.merge(
                self._stored(list(self._live_parts())).union(df.select(*output_cols))
            )
        # Each attempt writes to a unique folder, so partial output from a failed one is harmless.
        folder = f"{self.path}/{batch_no:09d}-{kind}-{uuid.uuid4().hex[:8]}-{name}"
        df.select(*output_cols).write.option(SUCCESS_MARKER_CONF, "true").parquet(
            folder
        )
        return True

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _attempts(self) -> list[_TablePart]:
        parts = []
        for folder in files.list_folder(self.spark, self.path):
            if match := re.fullmatch(r"(\d+)-(\w+)-\w+-(.+)", folder):
                parts.append(
                    _TablePart(
                        f"{self.path}/{folder}", int(match[1]), match[2], match[3]
                    )
                )
        return parts

    def _live_parts(self) -> Iterator[_TablePart]:
        """Yield committed batches from newest back to the latest snapshot, skipping older folders."""
        for part in reversed(self._attempts()):
            if files.is_write_complete(self.spark, part.path):
                yield part
                if part.kind == "snapshot":
                    return

    def _stored(self, parts: list[_TablePart]) -> DataFrame:
        schema = f"{self.schema}, batch_no int"
        if not parts:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*(part.path for part in parts))
