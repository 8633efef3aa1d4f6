"""UTC date truncation and file name timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Metric file name suffix. Captures year, month, day, hour, minute and second.
METRIC_FILE_SUFFIX_PATTERN = (
    r"_metrics_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)\.parquet\z"
)


def utc_day(instant: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {SECONDS_PER_DAY})))"
    )


def utc_week(instant: str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: str) -> Column:
    return F.trunc(utc_day(instant), "month")


def parse_metric_file_timestamp(file_name_col: str) -> Column:
    """Parse the UTC timestamp in a metric file name. Return null if it is missing or invalid."""
    parts = [
        F.regexp_extract(file_name_col, METRIC_FILE_SUFFIX_PATTERN, group).try_cast(
            "int"
        )
        for group in range(1, 7)
    ]
    return F.try_make_timestamp(*parts, F.lit("UTC"))
