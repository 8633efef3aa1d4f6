import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.llm import queries
from stayscope.llm.mixing import mix_sources, compute_sampling_rates
from stayscope.sources.tables import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'ten chars.' AS text", source
    )


def make_rates_df(spark, **rates):
    return create_local_dataframe(spark, rates.items(), "source string, rate double")


def test_sampling_rates_use_weights_or_temperature_scaled_sizes(docs):
    weighted = compute_sampling_rates(
        docs, {"books": 3, None: 1, "absent": 9}, budget=80_000
    )
    assert dict(weighted.select("source", "rate").collect()) == {
        "web": 0,
        "books": 1.5,
        None: 2,
    }
    scaled_shares = dict(
        compute_sampling_rates(docs).select("source", "target_share").collect()
    )
    assert scaled_shares == pytest.approx({"web": 4 / 7, "books": 2 / 7, None: 1 / 7})
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_mixture_matches_target_shares_and_is_shuffled(docs):
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    rows = mix_sources(docs, compute_sampling_rates(docs, weights)).collect()
    assert len(rows) == pytest.approx(21_000, rel=0.03)
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)
    for sample, tolerance in ((rows, 0.015), (rows[:1000], 0.06)):
        shares = {
            name: n / len(sample)
            for name, n in Counter(r.source for r in sample).items()
        }
        assert shares == pytest.approx(weights, abs=tolerance)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 15


def test_copy_counts_follow_poisson_distribution(spark, docs):
    counts = (
        mix_sources(docs, make_rates_df(spark, web=1.7))
        .groupBy("doc_id")
        .agg(F.count("*").alias("k"))
    )
    for k, n in counts.groupBy("k").count().collect():
        assert n / 16_000 == pytest.approx(
            math.exp(-1.7) * 1.7**k / math.factorial(k), abs=0.012
        )


def test_high_sampling_rate_does_not_underflow(spark, docs):
    mixed = mix_sources(docs.filter("doc_id < 100"), make_rates_df(spark, web=2000.0))
    counts = [n for _, n in mixed.groupBy("doc_id").count().collect()]
    assert (
        np.mean(counts) == pytest.approx(2000, abs=15) and 1200 < np.var(counts) < 3000
    )


def test_result_depends_on_seed_but_not_partitioning(spark, docs):
    rates = make_rates_df(spark, books=1.0)
    mixed = mix_sources(docs, rates).collect()
    assert mix_sources(docs.repartition(5), rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).collect() != mixed


def test_duplicate_rows_are_spread_across_partitions(spark):
    skewed = spark.range(8000, numPartitions=8).selectExpr(
        "7L doc_id", "'a' text", "'web' source"
    )
    mixed = mix_sources(skewed, make_rates_df(spark, web=3.0)).withColumn(
        "task", F.spark_partition_id()
    )
    sizes = Counter((row.task, row.copy_no) for row in mixed.collect())
    assert sizes and max(sizes.values()) < 8000


def test_edge_case_rows_are_copied_unchanged(spark, corpus_dir):
    rows = queries.source_mixture(spark, corpus_dir).collect()
    assert {tuple(row[:5]) for row in rows} <= set(make_edge_case_rows())
    assert {row.source for row in rows} == {row[3] for row in make_edge_case_rows()}
    assert {(row.rate, row.draw, row.doc) for row in rows} == {("extra",) * 3}
