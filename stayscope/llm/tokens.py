"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayscope.llm.frames import utf8_bytes, with_arrow_columns
from stayscope.llm.texts import Texts, split_at_offsets
from stayscope.session import broadcast_with_package

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000

# A tokenizer with these steps drops whitespace and never merges a letter with trailing punctuation.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as packed little-endian uint32 token ids using a ``tokenizers`` definition.

    If the definition shows that words are encoded independently, each distinct word is encoded
    once and cached, which produces the same ids about ten times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.wordwise = normalizers == WORDWISE_NORMALIZERS and splits[:1] == [
            WORDWISE_SPLIT
        ]
        self.added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> list[bytes]:
        raw_texts = texts.values.to_pylist()
        if not self.wordwise:
            return self._encode_each(raw_texts)
        return [
            (
                self._encode_each([text])[0]
                if any(map(text.__contains__, self.added_tokens))
                else ids
            )
            for text, ids in zip(raw_texts, self._encode_by_words(texts))
        ]

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), 1024):
            decoded = [
                text.decode(errors="replace") for text in texts[start : start + 1024]
            ]
            results = self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded += [np.array(result.ids, ID_TYPE).tobytes() for result in results]
        return encoded

    def _encode_by_words(self, texts: Texts) -> list[bytes]:
        follows_letter = texts.is_among(string.ascii_letters.encode())[:-1]
        is_punctuation = texts.is_among(string.punctuation.encode())[1:]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~texts.in_word[1:] | (follows_letter & is_punctuation)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_at_offsets(texts.data, boundaries).dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, unique_words))
        misses = [idx for idx, token_ids in enumerate(ids) if token_ids is None]
        for idx, token_ids in zip(
            misses, self._encode_each([unique_words[idx] for idx in misses])
        ):
            ids[idx] = token_ids
            # Frequent words appear early, so the cache needs no eviction once it is full.
            if len(self.known) < WORD_CACHE_SIZE and len(unique_words[idx]) <= 32:
                self.known[unique_words[idx]] = token_ids
        encoded_words = Texts(pa.array(ids, pa.large_binary()).take(words.indices))
        text_offsets = encoded_words.offsets[np.searchsorted(boundaries, texts.offsets)]
        return split_at_offsets(encoded_words.data, text_offsets).to_pylist()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    Returns one row per piece with ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of
    its token ids, and their ``ids_crc32``. If ``with_ids`` is set, the ``ids`` are included as
    little-endian uint32. A null or empty text yields only the EOS id, duplicate rows yield
    duplicate pieces, and other columns are ignored. The tokenizer file is read on the driver and
    broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    definition = broadcast_with_package(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def split_ids(encoded: bytes) -> list[tuple]:
        ids = np.frombuffer(encoded + eos_bytes, ID_TYPE)
        pieces = []
        for piece_idx, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            packed_ids = piece.tobytes() if with_ids else None
            pieces.append((piece_idx, start, len(piece), zlib.crc32(piece), packed_ids))
        return pieces

    def encode(values: pa.Array) -> list[list]:
        return [
            list(map(split_ids, _get_encoder(definition.value).encode(Texts(values))))
        ]

    schema = """pieces array<struct<
        piece: int, start: bigint, length: bigint, ids_crc32: bigint, ids: binary>>"""
    encoded = with_arrow_columns(
        docs.select("doc_id", "text"), encode, schema, utf8_bytes("text")
    )
    pieces = encoded.select("doc_id", F.inline("pieces"))
    return pieces if with_ids else pieces.drop("ids")
