"""Streaming cleanup of customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.cleaning import drop_incomplete_records
from stayscope.operators.encoding import with_form_codes
from stayscope.streaming.runtime import StreamJob, start_append_stream


def clean_customers(
    customers: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Deduplicate complete records and append them to the processed table.

    Gender uses the form's fixed encoding, since frequency-based indexing would change written rows.
    """
    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    complete_df = drop_incomplete_records(customers).withColumn(
        "total_spend", F.col("total_spend") + 0.0
    )
    encoded_df = with_form_codes(complete_df.dropDuplicates())
    processed_df = encoded_df.withColumn(
        "gender_index", F.col("gender_index").cast("double")
    )
    return start_append_stream(processed_df, folder, "processed", interval)
