"""Helpers for Spark sessions, shared cluster storage and concurrent job execution."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM interprets larger methods, which is slower than running without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARCHIVE_NAME = "stayscope_tasks.zip"
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("stayscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stayscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_total(
    df: DataFrame, value_expr: str = "1"
) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and sum ``value_expr`` in the same pass; by default, count rows."""
    observation = Observation()
    checkpointed_df = checkpointed(
        df.observe(observation, F.expr(f"sum({value_expr}) AS total"))
    )
    return checkpointed_df, observation.get["total"] or 0


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    with _ship_package_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        # Spark keeps this folder for the session and serves its files to current and new executors.
        path = Path(SparkFiles.getRootDirectory()) / "outgoing" / _ARCHIVE_NAME
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(path))


def broadcast_with_package(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast fitted parameters, shipping this package so executors can deserialise them."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key to use all cores for compute-heavy work on small data.

    Otherwise Spark would coalesce the data into a few long-running tasks. A DataFrame that already
    has enough partitions is returned unchanged. Checking the partition count triggers any pending
    shuffle in the plan, so pass a materialised DataFrame.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 3,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that short Spark stages share the cluster.

    Results preserve input order. Exceptions are raised only after all items have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
