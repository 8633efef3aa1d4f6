"""Use small inputs to test behaviour that only matters on large tables and real clusters."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from stayscope.models import model as model_format
from stayscope.operators import encoding
from stayscope.operators.scoring import (
    compute_confusion_counts_by_model,
    score_with_saved_models,
)
from stayscope.queries.inputs import read_usable_split
from stayscope.session import get_shared_folder, repartition_evenly
from stayscope.sources import saved_models
from stayscope.sources.saved_models import (
    load_models,
    iter_model_groups,
    build_model_table,
)
from stayscope.sources.tables import read_table
from stayscope.streaming.runtime import thin_copies
from tests.builders import make_random_customers
from tests.comparison import assert_same_table


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_repartition_evenly_never_reduces_parallelism(spark):
    single_input_rdd, multi_input_rdd = (
        repartition_evenly(spark.range(999, numPartitions=n), "id").rdd
        for n in (1, 500)
    )
    assert single_input_rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert multi_input_rdd.getNumPartitions() == 500


def test_index_by_frequency_high_and_low_cardinality_paths_match(spark, monkeypatch):
    df = spark.range(500).selectExpr("string(id * id % 37) AS gender")
    expected_df = encoding.index_by_frequency(df, "gender")
    monkeypatch.setattr(encoding, "FEW_SPELLINGS", 3)
    assert_same_table(encoding.index_by_frequency(df, "gender"), expected_df)


def test_scores_are_unchanged_when_models_are_loaded_in_multiple_groups(
    spark, awkward_dir
):
    test_df = read_usable_split(spark, awkward_dir, "test")
    models_df = read_table(spark, awkward_dir, "saved_models")
    assert len(list(iter_model_groups(models_df, max_nodes=1))) > 1
    assert_same_table(
        score_with_saved_models(test_df, models_df, max_nodes=1),
        score_with_saved_models(test_df, models_df),
    )


def test_large_model_is_chunked_across_rows_without_changing_predictions(
    spark, awkward_dir, monkeypatch
):
    test_df = read_usable_split(spark, awkward_dir, "test")
    models_df = read_table(spark, awkward_dir, "saved_models")
    monkeypatch.setattr(saved_models, "NODES_PER_ROW", 7)
    chunked_models_df = build_model_table(spark, load_models(models_df))
    assert chunked_models_df.count() > models_df.count()
    assert_same_table(
        compute_confusion_counts_by_model(test_df, chunked_models_df),
        compute_confusion_counts_by_model(test_df, models_df),
    )
    monkeypatch.setattr(model_format, "MAX_NODES", 7)
    with pytest.raises(ValueError, match="exceed the limit"):
        load_models(chunked_models_df)


def test_most_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr("IF(id < 10, id, -1) AS id")
    partially_deduplicated_df = thin_copies(df)
    assert partially_deduplicated_df.count() < 20
    assert partially_deduplicated_df.distinct().count() == 11


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
