"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import (
    html_extraction,
    language_id,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    top_k,
)
from stayscope.llm.frames import utf8_bytes
from stayscope.llm.pii_candidates import BASE_KINDS
from stayscope.llm.tokens import resolve_tokenizer_path
from stayscope.session import repartition_evenly
from stayscope.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_evenly(_read(spark, data_dir, "documents"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = _read_documents(spark, data_dir)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = _read_documents(spark, data_dir)
    classifier = quality_classifier.fit_text_classifier(
        docs, _read(spark, data_dir, "labels")
    )
    return quality_classifier.classify_quality(
        docs, classifier, F.col("source"), F.col("lang")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    pages = repartition_evenly(_read(spark, data_dir, "pages"), "page_id")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.induce_wrappers(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = _read(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", scale=256).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT asked.vec_id AS query_id,
       row_number() OVER (PARTITION BY asked.vec_id
                          ORDER BY best.score DESC, best.vec_id)::INT AS rank,
       best.vec_id, best.score
FROM vectors asked, LATERAL (
    SELECT vec_id, list_inner_product(asked.vector, vector)::BIGINT AS score
    FROM vectors WHERE vec_id != asked.vec_id ORDER BY score DESC, vec_id LIMIT 5
) best
WHERE asked.vec_id % 50 = 0
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.length(utf8_bytes("text")).cast("bigint")
    return repeats.remove_repeats(docs, repeats.index_repeats(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    detections = pii.find_pii(docs, pii.fit_pii_model(docs))
    count_exprs = [
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    ]
    return detections.withColumn(
        "base", F.expr("filter(pii_spans, span -> span.is_base)")
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample a shuffled, same-size corpus, weighting sources by the square root of their size."""
    docs = _read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes all prose quality rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    results = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs, reported=metrics)
    )
    base_failed = f"""n_words < {quality_rules.MIN_WORDS}
        OR 100 * n_repeat_words > {quality_rules.MAX_REPEAT_PERCENT} * n_words AS base_failed"""
    return results.selectExpr("doc_id", *metrics, base_failed, "kept")


QUERIES = (
    document_languages,
    document_quality,
    page_texts,
    nearest_embeddings,
    near_duplicates,
    repeated_passages,
    personal_data,
    source_mixture,
    packed_sequences,
    rule_verdicts,
)
