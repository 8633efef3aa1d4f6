"""Clean and deduplicate raw customer rows into complete records for model training."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayscope.functions.values import (
    has_known_levels,
    has_label,
    has_numeric_attributes,
    is_complete,
)
from stayscope.schema import CATEGORICAL_COLUMNS, LABEL, RECORD_COLUMNS, require_columns


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns are named: {', '.join(duplicates)}")
    return df.toDF(*names)


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_split_keys(df: DataFrame) -> list[str]:
    """Return the grouping keys for dataset splits: ``["split"]`` if present, otherwise ``[]``."""
    return [name for name in df.columns if name == "split"]


def has_required_values() -> Column:
    """Check that all attributes and the label are present. Empty strings count as present."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*CATEGORICAL_COLUMNS, LABEL)
    )
    return has_numeric_attributes() & F.expr(not_null_sql)


def drop_incomplete_records(customers: DataFrame) -> DataFrame:
    """Drop the identifier columns, then drop rows with missing values.

    Identifiers are dropped first so that rows missing only an id are retained.
    """
    require_columns(customers, RECORD_COLUMNS)
    return customers.select(*get_split_keys(customers), *RECORD_COLUMNS).filter(
        has_required_values()
    )


def deduplicate_records(customers: DataFrame) -> DataFrame:
    """Deduplicate complete records per split, merging different customers with identical values."""
    return drop_incomplete_records(customers).distinct()


def _keep_first_per_record(customers: DataFrame, condition: Column) -> DataFrame:
    require_columns(customers, RECORD_COLUMNS)
    if "row_key" not in customers.columns:
        customers = customers.withColumn("row_key", F.xxhash64(*RECORD_COLUMNS))
    aggs = [F.min("row_key").alias("row_key")]
    if "customerid" in customers.columns:
        aggs.append(F.min_by("customerid", "row_key").alias("customerid"))
    return (
        customers.filter(condition)
        .groupBy(*get_split_keys(customers), *RECORD_COLUMNS)
        .agg(*aggs)
    )


def get_cleaned_rows(customers: DataFrame) -> DataFrame:
    """Drop incomplete records and deduplicate the rest, keeping the lowest ``row_key``.

    If the input has no ``row_key``, as with the ETL output, a hash of the record is used.
    """
    return _keep_first_per_record(customers, has_required_values())


def get_usable_rows(customers: DataFrame) -> DataFrame:
    """Return the cleaned rows that have only known category levels and a label of 0 or 1."""
    return _keep_first_per_record(customers, is_complete() & has_label())


def unusable_reason() -> Column:
    """Return the first validation rule a record fails, or null if the record is usable."""
    return (
        F.when(~has_required_values(), "missing")
        .when(~has_known_levels(), "unknown_level")
        .when(~has_label(), "bad_label")
    )


def audit_cleaning(customers: DataFrame) -> DataFrame:
    """Return a one-row summary of how many raw rows each rule removes and how many are usable."""
    record_counts = customers.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    return record_counts.withColumn("reason", unusable_reason()).selectExpr(
        "zeroifnull(sum(copies)) AS n_raw",
        "zeroifnull(sum(copies) FILTER (WHERE reason <=> 'missing')) AS n_missing",
        "zeroifnull(sum(copies - 1) FILTER (WHERE NOT reason <=> 'missing')) AS n_repeats",
        "count_if(NOT reason <=> 'missing') AS n_cleaned",
        "count_if(reason = 'unknown_level') AS n_unknown_level",
        "count_if(reason = 'bad_label') AS n_bad_label",
        "count_if(reason IS NULL) AS n_usable",
    )
