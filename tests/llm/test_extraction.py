"""Test main text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidloom.llm import jobs
from bidloom.llm.extraction import extract_main_text
from bidloom.llm.extraction.density import main_text
from tests.builders import read_stored_rows
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_prose

ONE, TWO, THREE, NOISE = (generate_prose(seed) for seed in range(4))
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(12)) + "</ul>"
)


def make_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_text_density_finds_content_without_semantic_markup():
    teasers = "".join(
        f'<div><a href="/{i}">Another story</a> <span>Read on</span></div>'
        for i in range(6)
    )
    content = make_paragraphs(ONE, "Short.", f'{TWO} <a href="/x">A link.</a>')
    page = f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div>{content}</div><div>{teasers}</div></div><div>Imprint</div>"
    assert main_text(page).split("\n\n") == ["Title", ONE, "Short.", f"{TWO} A link."]


def test_density_threshold_keeps_second_content_block():
    first, second = (
        f"<div><div>{part}</div>{LINKS_HTML}</div>"
        for part in (make_paragraphs(ONE, TWO), make_paragraphs(THREE))
    )
    assert main_text(f"{LINKS_HTML}{first}<div>Sale!</div>{second}{LINKS_HTML}").split(
        "\n\n"
    ) == [ONE, TWO, THREE]


def test_excludes_dense_blocks_of_different_type_from_main_content():
    story = f'<p>{THREE}</p><div class="c1">{make_paragraphs(ONE, TWO, ONE, TWO)}</div>'
    comments = (
        "<div class='c2'>" + f"<div><b>A reader</b><p>{NOISE}</p></div>" * 3 + "</div>"
    )
    assert main_text(f"{LINKS_HTML}<div>{story}</div>{comments}").split("\n\n") == [
        THREE,
        ONE,
        TWO,
        ONE,
        TWO,
    ]
    assert (
        main_text(f"<article><h1>Title</h1>Brief.</article><article>{NOISE}</article>")
        == "Title\n\nBrief."
    )


def test_removes_boilerplate_longer_than_or_nested_in_article():
    page = f"""<head><title>Tab</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header>{NOISE}</header><div id="cookieNotice">{NOISE}</div><div>{NOISE}</div>
        <main><article><header><h1>Title</h1></header><p>Brief.<div class="ad slot">{NOISE}</div>{LINKS_HTML}
        <p style="display: none">{NOISE}<form><label>Mail</label></form><!-- {NOISE} --><p><a href="/">Source</a>
        <section class="comments"><article>{make_paragraphs(NOISE, NOISE)}</article></section></article></main>
        <aside>{NOISE}</aside><footer>{NOISE}"""
    assert main_text(page) == "Title\n\nBrief.\n\nSource"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &#233;&lt;b&gt;\n\t <b>bo</b>ld &am", "a &amp; é<b> bold &am"),
        ("<p><b>one<br>line<br><p>two<br> <br>three", "one line\n\ntwo\n\nthree"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>tail",
            "a\n\nb\n\nc\n\nd\n\ne\n\ntail",
        ),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>Wrapped text</div></form>",
            "Title\n\nWrapped text",
        ),
        ("</div></b><![odd]>1 < 2<!-- never closed", "1 < 2"),
        (f"x&#{'9' * 5_000};<a href='cut", "x\ufffd"),
        (f"<nav>{NOISE}</nav>{LINKS_HTML}", ""),
        ("<p>one <noscript><p>Allow scripts</p></noscript>line", "one line"),
    ],
    ids=range(8),
)
def test_handles_blocks_html_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = "<p> </p> <a/href> </a> <nav> <div> </div> <article> <li> <br> <h1> <svg> x & < <!".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "😀"
    long_html = make_paragraphs(*[ONE] * 10_000)
    pages = documents(
        spark,
        [
            (None, None, None),
            (1, None, ""),
            *[(2, "u", nested_html)] * 2,
            (3, "u", long_html),
        ],
        "pages",
    )
    extracted_df = extract_main_text(
        pages.selectExpr("*", "1 AS text", "'x' AS n_chars")
    )
    assert extracted_df.columns == [*pages.columns, "text", "n_chars"]
    assert collect_rows(extracted_df, "page_id", "left(text, 3)", "n_chars") == [
        (None, "", 0),
        (1, "", 0),
        *[(2, "😀", 1)] * 2,
        (3, ONE[:3], 10_000 * (len(ONE) + 2) - 2),
    ]


def test_job_extracts_exact_article_text_for_each_page(spark, week_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_stored_rows(week_dir, "pages")
    )
    assert collect_rows(jobs.page_texts(spark, week_dir), "page_id", "text") == expected


ARTICLE_HTML = f"<h1>Title</h1>{make_paragraphs(ONE, TWO)}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ARTICLE_HTML}</div><div><article><p>Read another story.</p></article></div>",
        f"<div><h1>Site</h1>All the news.</div><article><h2>Title</h2>{make_paragraphs(ONE, TWO)}</article>",
        f'<article class="post tag-cookies category-social">{ARTICLE_HTML}</article><footer>{NOISE * 9}</footer>',
        f'<div class="page has-sidebar no-ads"><div>{ARTICLE_HTML}</div></div><div id="comments">{NOISE * 9}</div>',
        f'<div><div class="post-header"><h1>Title</h1></div><div>{make_paragraphs(ONE, TWO)}</div></div>',
        f"<main><header><h1>Title</h1></header><div>{make_paragraphs(ONE, TWO)}</div></main>",
        f'<div role="main">{ARTICLE_HTML}</div><div>{make_paragraphs(*[NOISE] * 9)}</div>',
        f'<article>{ARTICLE_HTML}<div id="respond">{NOISE}</div><div class="gdpr">{NOISE}</div></article>',
    ],
    ids=[
        "teaser",
        "site title",
        "topics",
        "layout",
        "post header",
        "main header",
        "main role",
        "reply box",
    ],
)
def test_extracts_article_despite_misleading_attributes_and_tags(page):
    assert main_text(page).split("\n\n") == ["Title", ONE, TWO]


def test_keeps_anchors_code_and_tables_with_boilerplate_keywords():
    heading = '<h2 id="related-work">Related work</h2>'
    code = '<pre><code>x = 1 <span class="token comment"># why</span></code></pre>'
    table = '<table><tr class="header"><th>Name<tr><td>Value</table>'
    actual = main_text(
        f"<div>{make_paragraphs(ONE)}{heading}{code}{table}{make_paragraphs(TWO)}</div>"
    )
    assert actual.split("\n\n") == [
        ONE,
        "Related work",
        "x = 1 # why",
        "Name",
        "Value",
        TWO,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<section id=a>{}</section><section id=b>{}</section>",
        "<section class=opening>{}</section><div class=details>{}</div>",
        "<div><section id=a>{}</section></div><div><section id=b>{}</section></div>",
    ],
    ids=["ids", "tags and classes", "wrapped"],
)
def test_keeps_differently_named_sections(layout):
    texts = [generate_prose(seed) for seed in range(10, 19)]
    sections = layout.format(make_paragraphs(*texts[:5]), make_paragraphs(*texts[5:]))
    page = f"<main><h1>Title</h1>{sections}<section id=comments>{make_paragraphs(NOISE)}</section></main>"
    assert main_text(page).split("\n\n") == ["Title", *texts]


def test_density_sum_finds_content_continuing_outside_article():
    page = f"{LINKS_HTML}<main><article><h1>Title</h1><p>Brief.</article><div>{make_paragraphs(ONE, TWO, THREE)}</div></main>"
    assert main_text(page).split("\n\n") == ["Title", "Brief.", ONE, TWO, THREE]


def test_density_threshold_drops_unlabeled_teasers_and_keeps_short_article_text():
    teasers = "".join(
        f'<div><a href="/{i}">Another story</a> <span>Read on</span></div>'
        for i in range(6)
    )
    body = f"<div>{make_paragraphs(ONE, TWO)}</div><ul><li>Salt<li>Flour</ul>"
    page = f"<article><h1>Title</h1>Brief.{body}<div>{teasers}</div></article>"
    assert main_text(page).split("\n\n") == [
        "Title",
        "Brief.",
        ONE,
        TWO,
        "Salt",
        "Flour",
    ]
