"""Model selection over a stream of experiment runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import is_finite
from stayscope.operators.runs import best_run_agg, model_uri
from stayscope.session import checkpointed
from stayscope.sources.incremental import BatchTable, keep_latest_per_key
from stayscope.streaming.runtime import StreamJob, make_batch_sink, start

BEST_RUN_SCHEMA = """experiment string, model_name string, n_runs bigint, run_id string,
    started_at timestamp, recall double, model_uri string, is_champion boolean"""
_FAMILY_KEY = ["experiment", "model_name"]


def track_best_runs(
    runs: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Track each experiment's best run by recall per model family, and flag its champion."""
    table = BatchTable(
        runs.sparkSession,
        f"{folder}/best_runs",
        BEST_RUN_SCHEMA,
        keep_latest_per_key(*_FAMILY_KEY),
    )

    def with_champion_flag(updates_df: DataFrame) -> DataFrame:
        # A new champion also changes the previous champion's row, so rewrite whole experiments.
        updates_df = checkpointed(updates_df)
        affected_df = table.read().join(updates_df, "experiment", "left_semi")
        unchanged_df = affected_df.join(updates_df, _FAMILY_KEY, "left_anti")
        candidates_df = updates_df.unionByName(unchanged_df.drop("is_champion"))
        champion = best_run_agg("recall", "run_id").alias("champion")
        joined_df = candidates_df.join(
            candidates_df.groupBy("experiment").agg(champion), "experiment"
        )
        return joined_df.withColumn("is_champion", F.expr("run_id = champion.run_id"))

    best_runs_df = (
        runs.filter(F.isnotnull("model_name") & is_finite("recall"))
        .groupBy(*_FAMILY_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            best_run_agg("recall", "run_id", "started_at", "recall").alias("best"),
        )
        .select(*_FAMILY_KEY, "n_runs", "best.*")
        .select("*", model_uri())
    )
    query = start(
        best_runs_df,
        make_batch_sink(table, with_champion_flag),
        "update",
        f"{folder}/checkpoint",
        interval,
    )
    return StreamJob([query], table.read)
