"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. Its result is
written to the shared directory as Parquet and read back, so losing an executor never triggers
recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import language_id, mixing, packing, pii, simhash
from stayscope.llm.frames import stage_to_parquet
from stayscope.llm.queries import TOKENIZER
from stayscope.llm.tokens import resolve_tokenizer_path
from stayscope.session import repartition_evenly
from stayscope.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Select the document columns and repartition to use all cores."""
    return repartition_evenly(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with at least a 50% share.

    The language model is fitted on the labeled documents. If there are none, the result is empty.
    """
    docs = _prepare_documents(docs)
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the lowest id in each cluster."""
    return simhash.drop_near_duplicates(_prepare_documents(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and null texts."""
    docs = _prepare_documents(docs)
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample so that each source is weighted by the square root of its size.

    Null counts as a source. Upsampled rows keep their ``doc_id``.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 4,096-token sequences."""
    return packing.pack_documents(
        _prepare_documents(docs), resolve_tokenizer_path(TOKENIZER)
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
