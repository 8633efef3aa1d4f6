"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are scanned once. Documents with identical fingerprints are grouped before the search. The
Gray-order index then links similar fingerprints, and each connected component forms a cluster.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayscope.llm.components import connected_components
from stayscope.llm.frames import utf8_bytes, with_arrow_columns
from stayscope.llm.gray_index import BITS, PAGE_SIZE, build_similarity_edges
from stayscope.llm.texts import Texts, indices_within_groups
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def _shingle_hashes(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    starts, stops = texts.word_bounds
    # Normalise to one space after every word so that each shingle is a contiguous slice.
    offsets = np.append(0, np.cumsum(stops - starts + 1))
    normalised = np.full(offsets[-1], ord(" "), np.uint8)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[1:] - 1] = False
    normalised[is_word] = texts.data[texts.in_word]
    content = normalised.tobytes().lower()

    widths = np.minimum(texts.n_words, shingle_words)
    counts = np.where(widths > 0, texts.n_words - widths + 1, 0)
    first_word = np.repeat(
        np.cumsum(texts.n_words) - texts.n_words, counts
    ) + indices_within_groups(counts)
    slices = map(
        slice,
        offsets[first_word].data,
        (offsets[first_word + np.repeat(widths, counts)] - 1).data,
    )
    hashes = map(xxh64_intdigest, map(content.__getitem__, slices), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(first_word)).view(np.int64), counts


def simhash(values: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint: the bits set in more than half of its shingle hashes."""
    hashes, counts = _shingle_hashes(Texts(values), shingle_words)
    has_words = counts > 0
    starts = (np.cumsum(counts) - counts)[has_words]
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(BITS):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[has_words] |= (2 * votes > counts[has_words]).astype(
            np.int64
        ) << bit
    return fingerprints


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace a bigint ``fingerprint`` column, computed from the full ``text``.

    Shingles are space-joined word n-grams, ASCII-lowercased and hashed with XXH64. A text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_batch(values: pa.Array) -> list[np.ndarray]:
        return [simhash(values, shingle_words)]

    return with_arrow_columns(
        docs, hash_batch, "fingerprint bigint", utf8_bytes("text")
    )


def cluster_fingerprints(
    members: DataFrame, max_distance: int = MAX_DISTANCE, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``leader``, the minimum ``member`` in each connected component of similar fingerprints.

    ``members`` needs the columns ``member`` (any orderable type) and ``fingerprint``. It is scanned
    multiple times.
    """
    distinct = checkpointed(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        build_similarity_edges(distinct, max_distance, page_size)
    )
    duplicates = checkpointed(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    leaders = duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    leader_lookup = join_lookup(duplicates, leaders, ["root"]).select(
        "fingerprint", "leader"
    )
    clustered = join_lookup(members, leader_lookup, ["fingerprint"])
    return clustered.withColumn("leader", F.coalesce("leader", "member"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Texts without
    words have fingerprint 0 and are matched like any others. Duplicate rows are preserved,
    ``component_id`` is null only if all ids in the group are null, and other columns are ignored.
    """
    hashed = with_fingerprints(
        docs.selectExpr("doc_id AS member", "text"), shingle_words
    )
    clustered = cluster_fingerprints(checkpointed(hashed.drop("text")), max_distance)
    return clustered.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by the lower text
    hash. Among rows with the same id and text, the choice is arbitrary.
    """
    member_expr = (
        "struct(isnull(doc_id) AS unnamed, doc_id, xxhash64(text) AS version) AS member"
    )
    hashed = with_fingerprints(docs.selectExpr(member_expr, "text"), shingle_words)
    duplicates = (
        cluster_fingerprints(checkpointed(hashed.drop("text")), max_distance)
        .groupBy("member", F.expr("member != leader AS dropped"))
        .count()
        .filter("dropped OR count > 1")
        .drop("count")
    )
    duplicates = checkpointed(duplicates)
    flagged = join_lookup(
        docs.selectExpr(member_expr, "struct(*) AS doc"), duplicates, ["member"]
    )
    deduped = flagged.filter("dropped IS NULL")
    if not duplicates.filter("NOT dropped").isEmpty():
        deduped = deduped.unionByName(
            flagged.filter("NOT dropped").dropDuplicates(["member"])
        )
    return deduped.select("doc.*")
