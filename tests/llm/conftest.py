import pytest
from hypothesis import settings

from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_rows, write_tables

# Disable Hypothesis deadlines so load from the Spark session cannot cause flaky failures.
settings.register_profile("steady", deadline=None, derandomize=True, database=None)
settings.load_profile("steady")

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """score lang_pred kept rejected_by n_words fingerprint member doc host path quality
    evidence version content start length key pii_spans base draw rate copy_no count
    place""".split()
)


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case corpus, with extra columns to test name collisions."""
    rows = [
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in make_edge_case_rows()
    ]
    schema = DOCUMENT_SCHEMA + "".join(
        f", {name} string" for name in CONFLICTING_COLUMN_NAMES
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (107, 0),
        (100, 0),
        (999, 0),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=(rows, schema),
        labels=(labels, "doc_id bigint, quality int"),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark,
        tmp_path_factory.mktemp("empty"),
        documents=([], DOCUMENT_SCHEMA),
        labels=([], "doc_id bigint, quality int"),
        pages=([], "page_id bigint, url string, html string"),
        embeddings=([], "vec_id bigint, embedding array<float>"),
    )
