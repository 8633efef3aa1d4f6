"""Queries that prepare the customer tables for training."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.cleaning import deduplicate_records, drop_incomplete_records
from stayscope.operators.encoding import with_class_weights, with_stratified_folds
from stayscope.plans.features import encode_by_index, standardise, write_feature_layer
from stayscope.queries.inputs import (
    CLEANED_SQL,
    FEATURE_SQL,
    FILLED_SQL,
    PLAN_CODES_SQL,
    RECORD_SQL,
    SPLITS_SQL,
    USABLE_SQL,
    read_usable_split,
)
from stayscope.schema import LABEL, REQUEST_FIELDS, SPLITS
from stayscope.session import checkpointed, work_folder
from stayscope.sources.tables import read_splits, union_splits


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ID columns and rows with missing values from both splits, keeping duplicates."""
    return drop_incomplete_records(read_splits(spark, data_dir))


DROP_NULL_ROWS_SQL = f"SELECT split, {RECORD_SQL} FROM {SPLITS_SQL} WHERE {FILLED_SQL}"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated records of both splits, before encoding."""
    return deduplicate_records(read_splits(spark, data_dir))


DEDUP_ROWS_SQL = f"SELECT DISTINCT * FROM ({DROP_NULL_ROWS_SQL})"


def index_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-encode both splits as ten features, fitting the gender index on the training split."""
    return encode_by_index(
        read_splits(spark, data_dir), work_folder(spark, "gender-codes")
    )


INDEX_ENCODED_TABLE_SQL = f"""
    WITH cleaned AS (SELECT *, {PLAN_CODES_SQL} FROM {CLEANED_SQL}),
    codes AS (
        SELECT gender,
               (row_number() OVER (ORDER BY count(*) DESC, gender) - 1)::DOUBLE AS gender_index
        FROM cleaned WHERE split = 'train' GROUP BY gender)
    SELECT split, row_key, {", ".join(REQUEST_FIELDS)}, churn
    FROM cleaned LEFT JOIN codes USING (gender)"""


def one_hot_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot feature layer (15 features and the label) and return the written rows."""
    output_dir = work_folder(spark, "features")
    split_dirs = {split: f"{output_dir}/{split}" for split in SPLITS}
    return union_splits(
        write_feature_layer(
            read_splits(spark, data_dir), split_dirs, f"{output_dir}/quarantine"
        )
    )


ONE_HOT_TRAINING_TABLE_SQL = f"""
    SELECT split, row_key, {", ".join(f"{sql} AS {name}" for name, sql in FEATURE_SQL.items())},
           churn
    FROM {USABLE_SQL}"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both splits' features using the training mean and standard deviation."""
    return standardise(read_splits(spark, data_dir), work_folder(spark, "scaler"))


_STANDARDISED_SQL = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}"""
    for name in FEATURE_SQL
)
STANDARD_SCALE_SQL = f"""
    SELECT split, row_key, {_STANDARDISED_SQL}, churn FROM ({ONE_HOT_TRAINING_TABLE_SQL})"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights per training row to handle class imbalance."""
    labels = read_usable_split(spark, data_dir, "train").select("row_key", LABEL)
    return with_class_weights(checkpointed(labels))


CLASS_WEIGHTS_SQL = f"""
    SELECT row_key, churn,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY churn)) AS balanced_weight,
           IF(churn = 1, 1.13, 1)::DOUBLE AS positive_weight
    FROM {USABLE_SQL} WHERE split = 'train'"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of three stratified folds, in ``row_key`` order."""
    return with_stratified_folds(
        read_usable_split(spark, data_dir, "train").select("row_key", LABEL)
    )


STRATIFIED_FOLDS_SQL = f"""
    SELECT row_key, churn, (ntile(3) OVER (PARTITION BY churn ORDER BY row_key) - 1)::INT AS fold
    FROM {USABLE_SQL} WHERE split = 'train'"""
