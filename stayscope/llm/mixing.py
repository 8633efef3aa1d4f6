"""Mix sources to target weights using Poisson sampling, with only built-in Spark functions.

A source that must be upsampled to twice its size has a sampling rate of 2, and the number of copies
of each document is drawn from a Poisson distribution with that mean. Sampling needs no per-source
sort, row numbering or collect, so it scales to any source size. Draws are hash-based, so task
retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import null_safe_key, columns_except, deterministic_uniform
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed

# Beyond this many standard deviations, the tail probability is below a uniform draw's resolution.
_POISSON_TAIL_STDDEVS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    size_col: Column | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Compute the total size (``supply``), ``target_share`` and sampling ``rate`` per ``source``.

    Shares are proportional to ``weights``, and unlisted sources get a share of 0. Without weights,
    they are proportional to supply raised to ``exponent``, which upsamples small sources.
    ``size_col`` is the document size, by default in characters; null and negative sizes count as 0.
    ``budget`` is the target mixture size and defaults to the corpus size. Null is treated as a
    regular source. A source with zero supply gets rate 0, and its weight is redistributed.
    """
    if not all(
        0 <= value < float("inf") for value in [*(weights or {}).values(), budget or 0]
    ):
        raise ValueError("weights and the budget must be finite and not negative")
    doc_size = F.greatest(F.length("text") if size_col is None else size_col, F.lit(0))
    weight = F.pow("supply", F.lit(exponent))
    if weights is not None:
        keys = F.array(*(null_safe_key(F.lit(name)) for name in weights)).cast(
            "array<string>"
        )
        values = F.array(*map(F.lit, weights.values())).cast("array<double>")
        weight = F.try_element_at(
            F.map_from_arrays(keys, values), null_safe_key(F.col("source"))
        )
    sources_df = checkpointed(
        docs.groupBy("source")
        .agg(F.sum(doc_size).alias("supply"))
        .withColumn(
            "weight", F.coalesce(F.when(F.col("supply") > 0, weight), F.lit(0.0))
        )
    )
    total_size, total_weight = sources_df.agg(F.sum("supply"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    target_size = share * float((total_size or 0) if budget is None else budget)
    rate = F.zeroifnull(F.try_divide(target_size, "supply"))
    return sources_df.select(
        "source", "supply", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF per source: ``below`` holds P(X < k) for each k starting at ``least``.

    Probabilities are computed by recurrence and normalised last to avoid underflow at any rate.
    """
    tail_width = f"{_POISSON_TAIL_STDDEVS} * (sqrt(rate) + 1)"
    raw_pmf = f"""aggregate(sequence(least + 1, ceil(rate + {tail_width})), array(1D),
                            (p, k) -> array_append(p, element_at(p, -1) * rate / k))"""
    raw_cdf = f"aggregate({raw_pmf}, array(0D), (s, p) -> array_append(s, element_at(s, -1) + p))"
    return (
        rates.filter("rate > 0")
        .select(
            null_safe_key(F.col("source")).alias("source_key"),
            F.col("rate").cast("double"),
        )
        .withColumn("least", F.expr(f"greatest(floor(rate - {tail_width}), 0)"))
        .withColumn("sums", F.expr(raw_cdf))
        .withColumn("below", F.expr("transform(sums, s -> s / element_at(sums, -1))"))
        .select("source_key", "least", "below")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result.

    ``rates`` has one row per ``source`` with its ``rate``; other sources are dropped. The draw
    depends on ``doc_id``, ``text`` and the seed, any of which may be null, so duplicate rows get
    equal counts, and raising a rate only adds copies. Adds a zero-based ``copy_no`` and the
    ``shuffle_key`` that orders the result, overwriting existing columns with these names.
    """
    draws_df = docs.select(
        F.struct(*columns_except(docs, ["copy_no", "shuffle_key"])).alias("doc"),
        null_safe_key(F.col("source")).alias("source_key"),
        deterministic_uniform(f"copies {seed}", "doc_id", "text").alias("draw"),
        F.spark_partition_id().alias("origin"),
    )
    num_copies = "least + size(filter(below, chance -> chance <= draw)) - 1"
    return (
        join_lookup(draws_df, _build_poisson_cdfs(rates), ["source_key"])
        .selectExpr(
            "doc", "origin", "draw", f"explode(sequence(0L, {num_copies})) AS nth"
        )
        .filter("nth > 0")
        .selectExpr(
            "doc", "origin", "nth - 1 AS copy_no", "xxhash64(draw, nth) AS shuffle_key"
        )
        # Duplicate rows share shuffle keys; the tiebreaker lets Spark split them across tasks.
        .orderBy("shuffle_key", "origin")
        .select("doc.*", "copy_no", "shuffle_key")
    )
