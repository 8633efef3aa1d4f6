"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "th ing er st wh ea nd ly".split(),
    "south": "ción ñ os que ado ll ra ez".split(),
    "east": "sch ung ei ö tz keit ber pf".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !!",
    "x",
    "é𝄞 a b\x0bc\x00d",
    "a" * 700,
    "ab " * 30_000,
]


def prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build clean documents plus edge-case texts, nulls in every column and duplicates."""
    languages = list(SYLLABLES)
    rows = [
        (i, prose(i, 150, languages[i % 3]), languages[i % 3], f"site{i % 4}")
        for i in range(90)
    ]
    rows += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, prose(500, 80), "north", "site0"), (200, *rows[0][1:]), rows[1]]
    rows += [(201, prose(501, 99) + " made.up@mail.example.com", "north", "site1")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: tuple[list, str]
) -> str:
    for name, (rows, schema) in tables.items():
        pq.write_table(
            create_local_dataframe(spark, rows, schema).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
