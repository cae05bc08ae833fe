"""Test main-text extraction on synthetic HTML pages."""

import re
from html import unescape
from random import Random

import pytest

from namepoll.llm.html_extraction import find_consensus_paths, extract_main_text
from namepoll.llm.page_layout import Page
from namepoll.llm.queries import main_texts
from tests.llm.support import TABLE_SCHEMAS, make_random_words
from tests.support import assert_same_rows, create_dataframe, run_sql

ARTICLE_TEXT = (
    "A story that is told at some length, so that it is the main thing on its page."
)


def extract_single_page_text(html):
    page = Page(html)
    return " ".join(block.text for block in page.blocks_at(page.best_path()))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        pytest.param(
            f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}", id="endless reference"
        ),
        ("just\n text", "just text"),
        ("<p>a<b>b</b> <i>c</i><p>d<br>e<hr>f</p>g", "ab c d e f g"),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F600;&eacute;&nbsp;&am<b>p;</b> 1 < 2",
            "<p> &amp; 😀é &amp; 1 < 2",
        ),
        (
            "<P title='a>b'>x<!-- <p>no --><SCRIPT>'</p><p>no'</script ><style>p{}</style>y",
            "xy",
        ),
        ("<title>no</title><p>x<script>never closed <p>no", "x"),
        (
            "<nav>Home</nav><div class=cookie-notice>We use cookies</div><footer>Imprint</footer>",
            "",
        ),
        (
            f"<article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<footer>Tags</footer>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<header><h1>Site</h1></header><div><p>{ARTICLE_TEXT}<form>Send</form></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><section><p>{ARTICLE_TEXT * 3}</section><section>End</section>",
            f"{ARTICLE_TEXT * 3} End",
        ),
        (
            f"<div><p>{ARTICLE_TEXT}<div class='adSlot'>Buy</div><p hidden>no<p>More</div>",
            f"{ARTICLE_TEXT} More",
        ),
        (
            f"<div><p>{ARTICLE_TEXT}<p>See <a href=x>this</a><ul><li><a>1</a><li><a>2</a></ul>",
            f"{ARTICLE_TEXT} See this",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1><p>{ARTICLE_TEXT}</div></form>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<div class=post>Brief</div><div id=comments><article>{ARTICLE_TEXT}</article></div>",
            "Brief",
        ),
        (
            f"<div><p>{ARTICLE_TEXT}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>",
            f"{ARTICLE_TEXT} a b c d",
        ),
        (
            f"<div><h2>Title</h2><div><p>{ARTICLE_TEXT}</div></div><div>Aside</div>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<div>Quote:<blockquote>{ARTICLE_TEXT}</blockquote></div><div>Aside</div>",
            f"Quote: {ARTICLE_TEXT}",
        ),
        (
            f"<div class=a>{ARTICLE_TEXT}</div><div>Buy</div><div class=a>End</div>",
            f"{ARTICLE_TEXT} End",
        ),
        (f"<b><div>{ARTICLE_TEXT}</b> More</div></span></div>", f"{ARTICLE_TEXT} More"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    "part",
    [
        "<div><p>{text}</div>",
        "<div>{text}</div>",
        "<div class=part-{number}><p>{text}</div>",
        "<div id=part-{number}>{text}</div>",
        "<div class=part-{number}><div class=text><p>{text}</div></div>",
    ],
)
def test_extracts_full_article_split_across_containers(part):
    texts = ["It begins.", ARTICLE_TEXT, "It ends."]
    parts = [part.format(number=number, text=text) for number, text in enumerate(texts)]
    boilerplate = "<div class=ad>Buy this.</div><div><a href=x>Next page.</a></div>"
    assert extract_single_page_text(boilerplate.join(parts)) == " ".join(texts)


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<", "<a x='", "<!--", "<li><p>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_single_page_text("<p>start</p>" + piece * 50_000).startswith("start")


def test_host_consensus_corrects_single_page_scoring_errors(strained_spark):
    rng, pages, expected = Random(8), [], []
    layouts = {"a.test": ("left", "right"), "b.test": ("right", "left")}
    for page_id in range(40):
        host = list(layouts)[page_id % 2]
        article = " ".join(make_random_words(rng, 5 if page_id < 4 else 80))
        teaser = " ".join(make_random_words(rng, 30))
        html = f"""<div class='page p-{page_id}'>
            <div class={layouts[host][0]}><p>{article}<div class=x>Thanks for reading</div></div>
            <div class={layouts[host][1]}><p>{teaser}</div></div>"""
        pages.append(
            (page_id, f"https://{'WWW.' * (page_id % 3 == 0)}{host}:80/{page_id}", html)
        )
        expected.append((page_id, article, True))
    pages += [
        (40, None, pages[0][2]),
        (41, "//a.test", f"<main>{ARTICLE_TEXT}"),
        (None, "?", None),
    ] * 2
    expected += [
        (40, extract_single_page_text(pages[0][2]), False),
        (41, ARTICLE_TEXT, False),
        (None, "", False),
    ] * 2
    assert extract_single_page_text(pages[0][2]) != expected[0][1]

    pages_df = create_dataframe(strained_spark, pages, TABLE_SCHEMAS["pages"])
    paths = {host: f"body/div.p-*.page/div.{layouts[host][0]}" for host in layouts}
    consensus_df = find_consensus_paths(pages_df).selectExpr(
        "host", "winners.path", "winners.fixed"
    )
    assert_same_rows(
        consensus_df.collect(),
        [(x, [paths[x]], [[f"{paths[x]}/div.x"]]) for x in paths],
    )
    result_df = extract_main_text(pages_df).select("page_id", "text", "by_consensus")
    assert_same_rows(result_df.collect(), expected)


def test_extracts_article_elements_from_supplied_pages(spark, supplied_dir):
    expected = []
    for page_id, url, html in run_sql(
        supplied_dir, "SELECT page_id, url, html FROM pages"
    ):
        article = (html or "").partition("<article>")[2].partition("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        [row[:4] for row in main_texts(spark, supplied_dir).collect()], expected
    )
