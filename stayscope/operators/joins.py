"""Joins that handle skewed join keys."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.ordering import build_ordered_groups
from stayscope.session import checkpointed, checkpoint_with_total

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    busy_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join to a lookup table of unknown size that has one row per join key.

    The lookup is measured and broadcast if it fits in ``broadcast_bytes``. Otherwise only its
    entries for hot keys are broadcast. Each remaining key has less than 1 / ``busy_keys`` of the
    rows and goes through a sort-merge join.
    """
    lookup_df, size_bytes = checkpoint_with_total(
        lookup_df, "octet_length(to_json(struct(*)))"
    )
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    hot_keys = (
        df.groupBy(*join_keys)
        .count()
        .orderBy(F.desc("count"), *join_keys)
        .limit(busy_keys)
    )
    hot_lookup_df = F.broadcast(
        checkpointed(hot_keys.select(*join_keys).join(lookup_df, join_keys, "left"))
    )
    cold_df = df.join(hot_lookup_df, join_keys, "left_anti").join(
        lookup_df.hint("merge"), join_keys, "left"
    )
    return df.join(hot_lookup_df, join_keys).unionByName(cold_df)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    direction: Literal["backward", "forward"],
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the nearest event with the same join key, added as the ``match`` struct.

    ``row_order`` and ``event_order`` each name a timestamp column and a unique id. The event must
    be at most ``tolerance`` before (``backward``) or after (``forward``) the row, bounds inclusive.
    Timestamp ties are broken by the highest event id. Null keys never match.

    Rows and events are unioned into one sorted timeline, and each row takes the last preceding
    event. This avoids generating row-event pairs and spreads a hot key across many tasks.
    """
    sign = {"backward": "+", "forward": "-"}[direction]

    def to_timeline(
        source_df: DataFrame, order_by: tuple[str, str], is_row: bool
    ) -> DataFrame:
        return source_df.selectExpr(
            f"{join_key} AS timeline",
            f"{sign}unix_micros({order_by[0]}) AS moment",
            f"{is_row} AS is_row",
            f"{order_by[1]} AS id",
            "struct(*) AS content",
        ).filter("timeline IS NOT NULL")

    candidates = to_timeline(events, event_order, False).withColumn(
        "offer", F.struct("moment", "id", "content")
    )
    timeline_df = to_timeline(df, row_order, True).unionByName(
        candidates.drop("content"), allowMissingColumns=True
    )
    tolerance_micros = tolerance // timedelta(microseconds=1)
    joined_df = (
        build_ordered_groups(timeline_df, ["timeline"], ["moment", "is_row", "id"])
        .greatest_before("offer", "nearest")
        .rows()
        .filter("is_row")
        .selectExpr(
            "content.*",
            f"CASE WHEN moment - nearest.moment <= {tolerance_micros} THEN nearest.content END AS match",
        )
    )
    return joined_df.unionByName(
        df.filter(f"{join_key} IS NULL"), allowMissingColumns=True
    )
