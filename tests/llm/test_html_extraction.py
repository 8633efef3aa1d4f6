import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.llm import queries
from stayscope.llm.html_extraction import extract_main_text, induce_wrappers
from stayscope.llm.page_regions import Page, Wrapper
from stayscope.llm.tree_matching import assign_slots
from stayscope.sources.tables import create_local_dataframe
from tests.llm.corpora import prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(7)) + "</ul>"
)
LEGAL_BOILERPLATE = (
    "All rights are reserved by the made-up owner of this site, who says so at length. "
    * 9
)
LAYOUTS = {
    "marked": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div>
        <section id="comments">{comments}</section>
        </article><aside>{teaser}</aside></main><footer>{legal}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class="topMenu">{menu}</div>{banner}
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="comment-list">{comments}</div><div id="sidebar">{teaser}</div></div></form>""",
    "bare": """<div><div>{menu}</div>{banner}<div><div><h1>{title}</h1>{body}
        <p>Thanks for reading.</p></div><div>{advert}</div></div>
        <div>{comments}</div><div><p>{legal}</p></div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>{legal}</table>""",
    "masthead": """<div><h1>Site</h1><p>Made-up news, day {number}.<p>Since long ago.</div>
        <div><h2>{title}</h2>{body}</div><div>{legal}</div>""",
    "inset": """<div class="k1">{menu}</div><div class="q2"><h1>{title}</h1>
        <div class="z3"><div>Paid for</div><p>{advert}</div>{body}
        <div class="w4"><h3>Have your say</h3>{comments}</div></div>""",
}


def make_text_line(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


def make_synthetic_page(layout: str, page_no: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected article text."""
    rng = random.Random(page_no)
    blocks = [
        make_text_line(rng.random(), 6),
        *(make_text_line(rng.random(), 50) for _ in range(rng.randint(1, 9))),
    ]
    comments = (make_text_line(rng.random(), 30) for _ in range(rng.randint(0, 6)))
    markup = LAYOUTS[layout].format(
        number=page_no,
        menu=MENU,
        legal=LEGAL_BOILERPLATE,
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        banner=rng.choice(["", "<div>We are closed on Sundays.</div>"]),
        advert=make_text_line(rng.random(), 12),
        teaser=make_text_line(rng.random(), 40),
        comments="".join(
            f"<div><b>reader</b><p>{comment}</p></div>" for comment in comments
        ),
    )
    return markup, "\n".join(blocks)


def extract_with_empty_wrapper(markup: str) -> str:
    return Page(markup.encode()).main_text(Wrapper(None, {}, {}))


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("plain   text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a&amp;b &#x41;&eacute;\n\t&lt;p&gt;<P>in<i>line</i>",
            "a&b Aé <p>\ninline",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><p>a",
            "a",
        ),
        ('<p title="a > b"><b>one<br>two<p>three', "one\ntwo\nthree"),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul></article>", "a\nb\nc\nd\ne"),
        (
            "<p>a <span hidden>b<span>c</span>d</span> e<button><div>f</div></button>",
            "a e",
        ),
        ('<p style="display: none">a<p>b<svg><path/><title/></svg>c', "bc"),
        (
            "<nav>menu<article><h1>title</h1><p>after an unclosed menu",
            "title\nafter an unclosed menu",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        ("<article><p><a href=x>all link</a><p>cut off <a hre", "all link\ncut off"),
        ("<article>" + "<div>a" * 500, "\n".join("a" * 500)),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(13),
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_with_empty_wrapper(markup) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <nav> </nav> <h1> <form> <article> <svg> <td> <!-- < = ' a &"
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=40)


@given(TAG_SOUP, TAG_SOUP)
def test_alignment_handles_malformed_html(page_parts, exemplar_parts):
    page = Page("".join(page_parts).encode())
    exemplar = Page("".join(exemplar_parts).encode())
    assert len(assign_slots(page.shape, exemplar.shape)) == len(page.elements)
    assert "\n\n" not in page.main_text(Wrapper(exemplar.shape, {}, frozenset()))


def test_inserted_element_does_not_shift_slots():
    parts = ["<div><ul><li>a</ul></div>", "<div><h1>b</h1><p>c</div>", "<div>d</div>"]
    exemplar = Page("".join(parts).encode())
    page = Page("".join(["<div>e</div>", *parts]).encode())
    root, inserted, *rest = assign_slots(page.shape, exemplar.shape)
    assert [root, *rest] == assign_slots(
        exemplar.shape, exemplar.shape
    ) and inserted not in rest


def test_wrappers_extract_articles_from_all_layouts(spark):
    cases = [
        (layout, *make_synthetic_page(layout, page_no))
        for layout in LAYOUTS
        for page_no in range(25)
    ]
    cases += [cases[50]] * 200
    rows = [
        (i, f"https://{layout}.example.com/{i}", page)
        for i, (layout, page, _) in enumerate(cases)
    ]
    pages = create_local_dataframe(spark, rows, PAGE_SCHEMA)
    wrappers = induce_wrappers(pages)
    actual = extract_main_text(pages, wrappers).orderBy("page_id").collect()
    assert [row.text for row in actual] == [article for _, _, article in cases]
    assert {row.pages for row in wrappers.collect()} == {25}
    # This layout has no markup hints that distinguish boilerplate from article text.
    assert extract_with_empty_wrapper(cases[50][1]) != cases[50][2]


def make_single_host_pages(spark, markups: list[str]):
    rows = [(i, f"https://example.com/{i}", markup) for i, markup in enumerate(markups)]
    return create_local_dataframe(spark, rows, PAGE_SCHEMA)


def collect_main_texts(pages, wrappers) -> list[str]:
    return [
        row.text
        for row in extract_main_text(pages, wrappers).orderBy("page_id").collect()
    ]


def test_removes_boilerplate_from_rare_layouts_on_large_host(spark):
    sizes = {"marked": 200, "bare": 25, "table": 5, "masthead": 3, "inset": 3}
    training = [
        make_synthetic_page(layout, n)
        for layout, size in sizes.items()
        for n in range(size)
    ]
    held_out = [
        make_synthetic_page(layout, n) for layout in sizes for n in range(300, 305)
    ]
    markups, articles = map(list, zip(*training, *held_out))
    wrappers = induce_wrappers(make_single_host_pages(spark, markups[: len(training)]))
    assert (
        collect_main_texts(make_single_host_pages(spark, markups), wrappers) == articles
    )


def test_removes_layout_and_host_boilerplate_from_rare_layout(spark):
    markups, articles = [], []

    def add_page(
        seed: int, css_class: str, div_text: str, is_boilerplate: bool = False
    ) -> None:
        title = make_text_line(seed, 6)
        body = make_text_line(1000 + seed, 80)
        markups.append(
            f"<article><h1>{title}</h1><p>{body}<p>Thanks for reading.</p>"
            f'<div class="{css_class}">{div_text}</div></article>'
        )
        articles.append(
            "\n".join([title, body] if is_boilerplate else [title, body, div_text])
        )

    for seed in range(60):
        add_page(seed, "quote", make_text_line(2000 + seed, 9))
    for page_no in range(3):
        add_page(60 + page_no, "terms", "Prices may change.", is_boilerplate=True)
        add_page(70, "edition", f"Edition {page_no}.")
    add_page(80, "single", "Only this page has such a box.")
    pages = make_single_host_pages(spark, markups)
    assert collect_main_texts(pages, induce_wrappers(pages)) == articles


def test_preserves_shared_text_on_host_with_only_near_duplicates(spark):
    blocks = [make_text_line(seed, 50) for seed in range(8)]
    rows = []
    articles = []
    for layout in ("marked", "named", "table"):
        for page_no in range(10):
            body = [*blocks, f"Edition {page_no}."]
            page = LAYOUTS[layout].format(
                number=page_no,
                menu=MENU,
                legal=LEGAL_BOILERPLATE,
                title="One story",
                body="".join(f"<p>{block}</p>" for block in body),
                **dict.fromkeys(("banner", "advert", "teaser", "comments"), ""),
            )
            rows.append((len(rows), f"https://{layout}.example.com/{page_no}", page))
            articles.append("\n".join(["One story", *body]))
    pages = create_local_dataframe(spark, rows, PAGE_SCHEMA)
    actual = (
        extract_main_text(pages, induce_wrappers(pages)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == articles


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>word" * 50_000
    rows = [(1, None, "<p>a"), (2, "junk", None), (3, "http://a.example/", long_page)]
    rows += [(None, "http://a.example/", "<p>same")] * 4
    pages = create_local_dataframe(spark, rows, PAGE_SCHEMA).withColumns(
        {"text": F.lit(1), "host": F.lit(2)}
    )
    actual = (
        extract_main_text(pages, induce_wrappers(pages)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == ["same"] * 4 + [
        "a",
        "",
        "\n".join(["word"] * 50_000),
    ]
    assert {row.host for row in actual} == {2}


def test_sample_page_text_matches_article_element(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").drop("url")
    rows = queries.page_texts(spark, medium_dir).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", row.html, re.DOTALL)[0]
        )
        expected = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
