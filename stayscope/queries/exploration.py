"""Exploratory data analysis queries over the raw customer tables."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.cleaning import (
    audit_cleaning,
    deduplicate_records,
    get_usable_rows,
)
from stayscope.operators.encoding import summarize_category_levels
from stayscope.operators.profiling import (
    QUARTILES,
    column_summaries,
    first_rows,
    outliers,
    segment_churn_rates,
)
from stayscope.plans.exploration import explore
from stayscope.queries.inputs import (
    CLEANED_SQL,
    FILLED_SQL,
    KNOWN_LEVELS_SQL,
    RECORD_SQL,
    SPLITS_SQL,
    USABLE_SQL,
)
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_TYPES,
    CATEGORY_LEVELS,
    NUMERIC_COLUMNS,
    SPLITS,
)
from stayscope.session import work_folder
from stayscope.sources.tables import read_splits, read_table, union_splits

_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT row_key, '{name}' AS column_name, {name}::DOUBLE AS x FROM churn_train"
    for name in ("customerid", *NUMERIC_COLUMNS, "churn")
)
_BOXES_SQL = f"""
    WITH present AS (FROM ({_NUMBERS_SQL}) WHERE isfinite(x)),
    boxes AS (
        SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS q2,
               quantile_cont(x, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM present GROUP BY column_name)"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw training table, ordered by ``row_key``."""
    return first_rows(read_table(spark, data_dir, "churn_train"))


HEAD_ROWS_SQL = "FROM churn_train ORDER BY row_key LIMIT 5"


def profile_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw training table: types, missing counts, summary and box plot statistics."""
    customers = read_table(spark, data_dir, "churn_train")
    return explore(customers, work_folder(spark, "profile")).profile


_PRESENCE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type,
               count({name}) FILTER ({"true" if data_type == "string" else f"isfinite({name}::DOUBLE)"})
                   AS n_present,
               count(*) - n_present AS n_missing
        FROM churn_train""" for name, data_type in CUSTOMER_TYPES.items()
)
PROFILE_RAW_CUSTOMERS_SQL = f"""{_BOXES_SQL},
    figures AS (
        SELECT column_name, avg(x) AS mean_value, stddev_samp(x) AS sd,
               min(x) AS min_value, q1, q2, q3, max(x) AS max_value,
               min(x) FILTER (x BETWEEN low AND high) AS whisker_low,
               max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
               count(*) FILTER (x NOT BETWEEN low AND high) AS n_outliers
        FROM present JOIN boxes USING (column_name) GROUP BY ALL)
    SELECT * FROM ({_PRESENCE_SQL}) LEFT JOIN figures USING (column_name)"""


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the raw training table that are outliers under the 1.5 * IQR rule."""
    return outliers(read_table(spark, data_dir, "churn_train"))


OUTLIER_VALUES_SQL = f"""{_BOXES_SQL}
    SELECT row_key, column_name, x AS outlier_value,
           IF(x < low, 'low', 'high') AS side, IF(x < low, low, high) AS fence
    FROM present JOIN boxes USING (column_name) WHERE x NOT BETWEEN low AND high"""


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's numeric attributes in one pass, using approximate quartiles."""
    summaries = {
        split: column_summaries(
            read_table(spark, data_dir, f"churn_{split}").select(*NUMERIC_COLUMNS),
            approximate_quartiles=True,
        )
        for split in SPLITS
    }
    return union_splits(summaries).selectExpr(
        *("split", "column_name AS attribute_name", "n_present", "mean_value", "sd"),
        *("min_value", *QUARTILES, "max_value"),
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the usable rows remaining, per split."""
    return union_splits(
        {
            split: audit_cleaning(read_table(spark, data_dir, f"churn_{split}"))
            for split in SPLITS
        }
    )


CLEANING_AUDIT_SQL = f"""
    WITH checked AS (
        SELECT split,
               CASE WHEN NOT ({FILLED_SQL}) THEN 'missing'
                    WHEN row_number() OVER (PARTITION BY split, {RECORD_SQL}) > 1 THEN 'repeat'
                    WHEN NOT ({KNOWN_LEVELS_SQL}) THEN 'level'
                    WHEN churn NOT IN (0, 1) THEN 'label' ELSE 'usable' END AS fate
        FROM {SPLITS_SQL})
    SELECT split, count(*) AS n_raw,
           count(*) FILTER (fate = 'missing') AS n_missing,
           count(*) FILTER (fate = 'repeat') AS n_repeats,
           n_raw - n_missing - n_repeats AS n_cleaned,
           count(*) FILTER (fate = 'level') AS n_unknown_level,
           count(*) FILTER (fate = 'label') AS n_bad_label,
           count(*) FILTER (fate = 'usable') AS n_usable
    FROM checked GROUP BY split"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize category levels to expose unknown levels and indices that differ between splits."""
    return summarize_category_levels(deduplicate_records(read_splits(spark, data_dir)))


_SPELLINGS_SQL = " UNION ALL ".join(
    f"""SELECT split, '{name}' AS attribute_name, {name} AS level_name, count(*) AS n_rows,
               (list_position({list(levels)}, {name}) - 1)::INT AS form_code
        FROM cleaned GROUP BY ALL"""
    for name, levels in CATEGORY_LEVELS.items()
)
CATEGORY_LEVELS_SQL = f"""
    WITH cleaned AS {CLEANED_SQL}
    SELECT split, attribute_name, level_name, n_rows, n_rows / sum(n_rows) OVER category AS share,
           (row_number() OVER (category ORDER BY n_rows DESC, level_name) - 1)::INT
               AS frequency_code,
           form_code
    FROM ({_SPELLINGS_SQL}) WINDOW category AS (PARTITION BY split, attribute_name)"""


def churn_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's row count and churn rate per category combination, with subtotals."""
    return segment_churn_rates(get_usable_rows(read_splits(spark, data_dir)))


_SPLIT_RATES_SQL = ", ".join(f"""count(*) FILTER (split = '{split}') AS {split}_rows,
        count(*) FILTER (split = '{split}' AND churn = 1) AS {split}_churners,
        avg(churn) FILTER (split = '{split}') AS {split}_rate""" for split in SPLITS)
CHURN_RATES_BY_SEGMENT_SQL = f"""
    SELECT {", ".join(f"coalesce({name}, 'ALL') AS {name}" for name in CATEGORICAL_COLUMNS)},
           {_SPLIT_RATES_SQL}
    FROM {USABLE_SQL} GROUP BY CUBE ({", ".join(CATEGORICAL_COLUMNS)}) HAVING count(*) > 0"""
