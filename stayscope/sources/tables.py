"""Input table schemas and Parquet read and write helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.schema import ATTRIBUTES, CUSTOMER_TYPES, SPLITS, require_columns
from stayscope.session import map_concurrently
from stayscope.sources import files

CUSTOMER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CUSTOMER_TYPES.items())
ATTRIBUTE_SCHEMA = ", ".join(f"{name} {CUSTOMER_TYPES[name]}" for name in ATTRIBUTES)
METRIC_SCHEMA = (
    "accuracy double, precision_score double, recall double, f1_score double"
)
CONFUSION_SCHEMA = "tp bigint, fp bigint, tn bigint, fn bigint"
MONITORING_SCHEMA = f"""run_date string, model_name string, {METRIC_SCHEMA}, {CONFUSION_SCHEMA},
    actual_ratio double, predicted_ratio double,
    test_sample_size bigint, train_sample_size bigint"""

# A backlog is processed in micro-batches of at most this size, with a checkpoint after each one.
BYTES_PER_BATCH = 8 * 2**30

# Writer option that controls whether a completed write creates a _SUCCESS marker.
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

SCHEMAS = {
    "customer_csv_lines": "file_name string, line_no bigint, split string, line_text string",
    "churn_train": f"row_key bigint, {CUSTOMER_SCHEMA}",
    "churn_test": f"row_key bigint, {CUSTOMER_SCHEMA}",
    "scoring_requests": "request_id bigint, received_at timestamp, caller string, body string",
    "prediction_log": f"""prediction_id bigint, customerid bigint, model_name string,
        scored_at timestamp, logged_at timestamp, {ATTRIBUTE_SCHEMA},
        probability double, churn int""",
    "churn_outcomes": """outcome_id bigint, customerid bigint,
        observed_at timestamp, received_at timestamp, churn int""",
    "experiment_runs": f"""run_id string, experiment string, job_name string, run_status string,
        started_at timestamp, ended_at timestamp, model_name string,
        params array<struct<param: string, setting: string>>, {METRIC_SCHEMA}""",
    "saved_models": """run_id string, model_name string, link_kind string, intercept double,
        terms array<struct<feature: string, center: double, spread: double,
                           weight: double, square_weight: double>>,
        nodes array<struct<tree_no: int, node_no: int, feature: string, threshold: double,
                           left_no: int, right_no: int, gain: double, leaf_value: double>>""",
    "monitoring_logs": f"file_name string, {MONITORING_SCHEMA}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    # Spark would otherwise silently fill missing columns with nulls.
    require_columns(spark.read.parquet(path), schema.names)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a folder or glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def union_splits(splits: dict[str, DataFrame]) -> DataFrame:
    """Union the splits, tagging each row with its source in a leading ``split`` column."""
    tagged_dfs = [
        df.select(F.lit(split).alias("split"), "*") for split, df in splits.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and test customers into one DataFrame."""
    return union_splits(
        {split: read_table(spark, data_dir, f"churn_{split}") for split in SPLITS}
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_splits(df: DataFrame, folders: dict[str, str]) -> dict[str, DataFrame]:
    """Overwrite each split's table with that split's rows and read the tables back."""

    def overwrite_split(split: str) -> DataFrame:
        return overwrite_table(
            df.where(F.col("split") == split).drop("split"), folders[split]
        )

    return dict(
        zip(folders, map_concurrently(df.sparkSession, overwrite_split, folders))
    )


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the whole table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_or_empty(df.sparkSession, path, df.schema.toDDL())


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    # Restore the column order, since Spark moves partition columns to the end.
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters.

    Using Arrow embeds the rows in the query plan, so no Python task runs and the size is known.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
