"""Main-text extraction by wrapper induction over the pages of each host.

A host's pages are grouped into nested layouts, the broadest of which covers the whole host, and
aligned with each layout's most common tree. Text that appears in the same slot on most pages of a
layout is template text, and slots whose text varies are content. Pages are hashed map-side and
counted by aggregation, so no task holds all the pages of a host. Each page is joined only with its
own slots, regardless of how many slots its host has.
"""

import json
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.dom import parse_html
from stayscope.llm.frames import (
    columns_except,
    stage_to_parquet,
    utf8_bytes,
    with_arrow_columns,
)
from stayscope.llm.page_regions import Page, Wrapper
from stayscope.llm.tree_matching import (
    assign_slots,
    encode_shape,
    fold_repeats,
    layouts_of,
    stable_hash,
)
from stayscope.llm.urls import extract_host_and_folder
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed

_SHAPE_KEY = ["host", "shape"]
_LAYOUT_KEY = ["host", "layout"]
_SLOT_KEY = [*_LAYOUT_KEY, "slot"]
_OUTLINE_SCHEMA = """identity bigint, shape string,
    elements array<struct<prose: bigint, texts: array<bigint>>>"""


def _compute_outlines(htmls: pa.Array) -> list[list]:
    identities, shapes, elements = [], [], []
    for page in map(Page, htmls.to_pylist()):
        identities.append(page.identity())
        shapes.append(page.shape)
        elements.append(
            [
                (
                    page.prose[element],
                    sorted({stable_hash(block.text) for block in element.blocks}),
                )
                for element in page.elements
            ]
        )
    return [identities, shapes, elements]


def _align_shapes(shapes: pa.Array, exemplars: pa.Array) -> list[list]:
    return [list(map(assign_slots, shapes.to_pylist(), exemplars.to_pylist()))]


def _compute_layouts(shapes: pa.Array) -> list[list]:
    return [list(map(layouts_of, shapes.to_pylist()))]


def _explode_layouts(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per ``layout``. A higher ``level`` is more specific."""
    with_layouts = with_arrow_columns(
        shapes, _compute_layouts, "layouts array<bigint>", "shape"
    )
    return with_layouts.selectExpr(
        *shapes.columns, "posexplode(layouts) AS (level, layout)"
    )


def _with_aligned_slots(shape_layouts: DataFrame, exemplars: DataFrame) -> DataFrame:
    """Add ``slots`` by aligning each shape with the exemplars of its layouts.

    When several layouts cover the same pages, only the broadest is used.
    """
    shape_pairs = (
        join_lookup(
            shape_layouts,
            exemplars.select(*_LAYOUT_KEY, "slot_pages", "exemplar"),
            _LAYOUT_KEY,
        )
        .filter("exemplar IS NOT NULL")
        .groupBy(*_SHAPE_KEY, F.col("slot_pages").alias("layout_pages"))
        .agg(F.min(F.struct("level", "layout", "exemplar")).alias("widest"))
        .select(*_SHAPE_KEY, "layout_pages", "widest.*")
    )
    return with_arrow_columns(
        shape_pairs, _align_shapes, "slots array<bigint>", "shape", "exemplar"
    )


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.8
) -> DataFrame:
    """Learn one wrapper per host and layout from the ``url`` and full ``html`` of all pages.

    Returns one row per ``host``, ``layout`` and ``slot``, with the host's page count (``pages``),
    the number of pages containing the slot (``slot_pages``), the mean prose length of its subtree
    (``mean_prose``) and the hashes of its constant texts (``constants``). The root row, slot 0,
    also holds the layout's ``exemplar`` tree.

    A text is constant if it appears in a slot on at least a ``min_support`` fraction of the
    layout's pages with that slot, and on at least ``min_pages`` pages, regardless of host size.
    Duplicate pages count once. Layouts with fewer than ``min_pages`` pages, and pages without a
    host, get no wrapper of their own.
    """
    host_pages = pages.select(
        extract_host_and_folder("url")[0].alias("host"), "html"
    ).dropna()
    outlines = checkpointed(
        with_arrow_columns(
            host_pages, _compute_outlines, _OUTLINE_SCHEMA, utf8_bytes("html")
        )
        .groupBy("host", "identity")
        .agg(F.min(F.struct("shape", "elements")).alias("outline"))
        .select("host", "outline.*")
    )
    shape_layouts = checkpointed(
        _explode_layouts(outlines.groupBy(*_SHAPE_KEY).count())
    )
    exemplars = (
        shape_layouts.groupBy(*_LAYOUT_KEY)
        .agg(
            F.expr("sum(count) AS slot_pages"),
            F.expr("max_by(shape, (count, md5(shape))) AS exemplar"),
        )
        .filter(F.col("slot_pages") >= min_pages)
    )
    alignments = (
        _with_aligned_slots(shape_layouts, exemplars)
        .groupBy(*_SHAPE_KEY)
        .agg(
            F.expr("max(layout_pages) AS pages"),
            F.expr("collect_list((layout, slots)) AS views"),
        )
    )
    slot_elements = (
        join_lookup(outlines, alignments, _SHAPE_KEY)
        .selectExpr("host", "pages", "elements", "inline(views)")
        .selectExpr(*_LAYOUT_KEY, "pages", "inline(arrays_zip(slots, elements))")
        .selectExpr(*_LAYOUT_KEY, "pages", "slots AS slot", "elements.*")
    )
    # Append a null sentinel for the slot itself, so one aggregation counts both slots and texts.
    counts = checkpointed(
        slot_elements.withColumn(
            "text", F.expr("explode(array_append(texts, bigint(NULL)))")
        )
        .groupBy(*_SLOT_KEY, "pages", "text")
        .agg(F.count("*").alias("n"), F.avg("prose").alias("mean_prose"))
        .filter(f"text IS NULL OR n >= {min_pages}")
    )
    slots = (
        counts.filter("text IS NULL").drop("text").withColumnRenamed("n", "slot_pages")
    )
    constants = (
        join_lookup(
            counts.filter("text IS NOT NULL"),
            slots.select(*_SLOT_KEY, "slot_pages"),
            _SLOT_KEY,
        )
        .filter(f"n >= {min_support} * slot_pages")
        .groupBy(*_SLOT_KEY)
        .agg(F.sort_array(F.collect_list("text")).alias("constants"))
    )
    return checkpointed(
        slots.join(constants, _SLOT_KEY, "left")
        .withColumn("constants", F.expr("coalesce(constants, array())"))
        .join(
            exemplars.selectExpr(*_LAYOUT_KEY, "0L AS slot", "exemplar"),
            _SLOT_KEY,
            "left",
        )
    )


def _compute_shapes(htmls: pa.Array) -> list[list]:
    roots = (parse_html(html.decode(errors="replace")) for html in htmls.to_pylist())
    return [[encode_shape(fold_repeats(root)) for root in roots]]


def _wrappers_by_shape(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Collect each shape's slot statistics, by layout and element position, as JSON ``wrappers``."""
    elements = _with_aligned_slots(
        _explode_layouts(shapes), wrappers.filter("slot = 0")
    ).selectExpr(*_SHAPE_KEY, "level", "layout", "posexplode(slots) AS (place, slot)")
    # A broader layout is redundant for a slot unless it observed that slot on additional pages.
    return (
        join_lookup(elements, wrappers.drop("pages", "exemplar"), _SLOT_KEY)
        .filter("slot_pages IS NOT NULL")
        .groupBy(*_SHAPE_KEY, "place", "slot_pages")
        .agg(
            F.max(F.struct("level", "place", "mean_prose", "constants")).alias("known")
        )
        .groupBy(*_SHAPE_KEY)
        .agg(F.to_json(F.sort_array(F.collect_list("known"))).alias("wrappers"))
    )


@lru_cache(maxsize=256)
def _decode_wrappers(shape: str, encoded: str | None) -> list[Wrapper]:
    """Deserialize one wrapper per layout, keyed by the shape's own slots.

    Mean prose length comes from the most specific layout.
    """
    if encoded is None:
        return [Wrapper(None, {}, {})]
    slots = assign_slots(shape, shape)
    mean_prose = {}
    constants_by_level = defaultdict(dict)
    for stats in json.loads(encoded):
        slot = slots[stats["place"]]
        mean_prose[slot] = stats["mean_prose"]
        if stats["constants"]:
            constants_by_level[stats["level"]][slot] = frozenset(stats["constants"])
    return [
        Wrapper(shape, mean_prose, constants)
        for constants in constants_by_level.values() or [{}]
    ]


def _extract_texts(htmls: pa.Array, wrappers: pa.Array) -> list[list]:
    pairs = zip(map(Page, htmls.to_pylist()), wrappers.to_pylist())
    return [
        [
            page.main_text(*_decode_wrappers(page.shape, encoded))
            for page, encoded in pairs
        ]
    ]


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with each page's main content.

    Blocks are joined with newlines in document order. Null or empty ``html`` yields empty text, and
    malformed markup is parsed on a best-effort basis. If a host has no wrapper, extraction falls
    back to the page's own structure. Duplicate rows are preserved, and ties between regions resolve
    to the first.
    """
    # An empty host matches no wrapper and, unlike null, can be handled as a skewed join key.
    host_pages = pages.select(
        F.coalesce(extract_host_and_folder("url")[0], F.lit("")).alias("host"),
        F.struct(*columns_except(pages, ["text"])).alias("page"),
    )
    with_shapes = stage_to_parquet(
        with_arrow_columns(
            host_pages, _compute_shapes, "shape string", utf8_bytes("page.html")
        ),
        "shaped-pages",
    )
    wrapper_lookup = _wrappers_by_shape(
        checkpointed(with_shapes.select(*_SHAPE_KEY).distinct()), wrappers
    )
    with_wrappers = join_lookup(with_shapes, wrapper_lookup, _SHAPE_KEY)
    extracted = with_arrow_columns(
        with_wrappers,
        _extract_texts,
        "text string",
        utf8_bytes("page.html"),
        "wrappers",
    )
    return extracted.select("page.*", "text")
