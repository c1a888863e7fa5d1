"""Test main text extraction on synthetic sites with known article text."""

import html
import math
import re
import time

import pytest

from factmill.llm import queries
from factmill.llm.page_outline import PageParser
from factmill.llm.style_tree import extract_main_text, score_blocks
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import InputTables, assert_same_rows


def _extract(spark, rows, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )
    return extract_main_text(pages_df, **options).select("page_id", "text")


def _make_expected_article(page):
    inner_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
    text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
    return page["page_id"], page["url"], text, len(text)


def test_extracts_sample_articles_without_semantic_markup(
    spark, sample, record_property
):
    pages = InputTables(sample.folder.replace("sf0.01", "sf0.1"))["pages"]
    articles = {
        (page_id, text) for page_id, _, text, _ in map(_make_expected_article, pages)
    }
    div_only_pages = (
        re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page["html"])
        for page in pages
    )
    rows = [
        (page["page_id"], page["url"], page_html)
        for page, page_html in zip(pages, div_only_pages)
    ]
    n_correct = len(
        articles.intersection(_extract(spark, rows, use_markup=False).collect())
    )
    record_property("pages_right", n_correct)
    assert n_correct > 0.98 * len(pages)
    assert not articles.intersection(
        _extract(spark, (tuple(page.values()) for page in pages), threshold=0).collect()
    )


def test_keeps_article_text_with_boilerplate_like_ids_and_classes(spark):
    cases = {
        "<article><h1>{0}</h1><p>{1}<section id=social-impact><p>{2}</section></article>": "{0} {1} {2}",
        "<article><h1>{0}</h1><p>{1}<h2 id=related-work>Related work</h2><p>{2}</article>": "{0} {1} Related work {2}",
        "<article><h1>{0}</h1><p>{1} to <span class=share-price>7 dollars</span>.</article>": "{0} {1} to 7 dollars.",
        "<article><h1>{0}</h1><p>{1}<pre>x <span class=comment># why</span></pre></article>": "{0} {1} x # why",
        "<main><h1>{0}</h1><article><p>{1}<p>{2}</article></main><div>{3}</div>": "{0} {1} {2}",
        "<div class=post><h1>{0}</h1><p>{1}</div><div id=commentlist><p>{2}</div>": "{0} {1}",
        "<div><h1>{0}</h1><div class=lead>{3}</div><div><p>{1}<p>{2}</div></div>": "{0} {3} {1} {2}",
    }
    rows, expected = [], []
    for i, (page_template, text_template) in enumerate([*cases.items()] * 30):
        parts = [
            " ".join(generate_words(4 * i + part_index, length))
            for part_index, length in enumerate((4, 40, 60, 8))
        ]
        rows.append(
            (i, f"http://site{i % len(cases)}.example/", page_template.format(*parts))
        )
        expected.append((i, text_template.format(*parts)))
    assert_same_rows(_extract(spark, rows), expected)


def test_block_importance_matches_reference_entropy(spark):
    block_texts = [
        [f"Title {i % 12:02}" for i in range(24)],
        [f"Text {i:035}" for i in range(24)],
    ]
    block_texts += [[f"Offer {min(i % 4, 2)}" for i in range(24)], ["The same"] * 24]
    template = (
        "<div><h1>{}</h1><p>{}</div><div>{}</div><div class=social-proof>{}</div>"
    )
    rows = [
        (i, "http://site.example/", template.format(*texts))
        for i, texts in enumerate(zip(*block_texts))
    ]

    def compute_smoothed_entropy(texts):
        entropy = -sum(
            texts.count(text) / 24 * math.log(texts.count(text) / 24, 24)
            for text in set(texts)
        )
        return (24 * entropy + 1) / 25

    title_entropy, body_entropy, offer_entropy, static_entropy = map(
        compute_smoothed_entropy, block_texts
    )
    article_weight = 8 * title_entropy + 40 * body_entropy
    expected = [
        title_entropy,
        1.0,
        offer_entropy * 7 * offer_entropy / article_weight,
        0.7 * static_entropy * 8 * static_entropy / article_weight,
    ]
    scored_df = score_blocks(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    ).select("blocks.importance")
    assert [row.importance for row in scored_df.collect()] == [
        pytest.approx(expected, abs=1e-8)
    ] * 24


@pytest.mark.parametrize("use_markup", [False, True])
def test_entropy_removes_boilerplate_without_markup_hints(spark, use_markup):
    templates = [
        "<div><p>Home<p>News<p>Contact</div><div><h1>{0}</h1><p>{1}<p>{2}<div>Tell a friend</div></div><div>{3}</div>",
        "<table><tr><td class=q1>Welcome here<tr><td>{3}<td><b>{0}</b><br>{1}<br>{2}<td>All rights reserved</table>",
    ]
    rows, expected = [], []
    for i in range(120):
        site = 2 if i < 3 else i % 2
        parts = [
            " ".join(generate_words(3 * i + part_index, length))
            for part_index, length in enumerate((4, 30, 50))
        ]
        parts[2] = "A paragraph that a few articles share." if i % 10 == 9 else parts[2]
        page = templates[site % 2].format(*parts, f"Offer number {i % 3 * (site < 2)}")
        n_copies = 60 if i == 4 else 1
        rows += [(i, f"https://user@SITE{site}.example:80{i}/{i}", page)] * n_copies
        expected += [(i, " ".join(parts))] * n_copies
    assert_same_rows(_extract(spark, rows, use_markup=use_markup), expected)


def test_falls_back_to_markup_for_single_page_hosts(spark):
    long_text = " ".join(generate_words(1, 200_000))
    cases = {
        None: "",
        "": "",
        "plain &lt;text&gt; &amp;c &#x1F600; 1 < 2": "plain <text> &c 😀 1 < 2",
        "<head><title>T</title><style>p{}</style><script>if (a<b) x='</p>'</script></head>a": "a",
        "<P>a<B>b</b>c<!-- <p>no -->d": "abcd",
        '<p title="a > b">1\n\t 2&nbsp;3<br>4</p>5<ul><li>6<li>7</ul>': "1 2 3 4 5 6 7",
        "<nav>Menu</nav><footer>Foot</footer><article></article>": "",
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body <a href=x>link</a>."
        "<span class=ad>Buy <span>it</span> now</span></p><form>Mail<button>Go</button></form></article>"
        "<section id=readerComments><article>A comment that is far longer than the article.</article></section>"
        "<div>Odd</div><p hidden>Hidden": "Title Body link.",
        "<form><div class='page sidebar-left'><h1>Title</h1><p>The whole page is one form.<div class=sidebar>Side": (
            "Title The whole page is one form."
        ),
        "<div><a href=1>Home</a> | <a href=2>News</a></div><div class=has-comments>This stays.</div>": "This stays.",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        "<div>" * 5000 + "deep": "deep",
        f"<article><p>{long_text}</p></article><script>never closed": long_text,
    }
    rows = [
        (i, None if i % 2 else f"http://host{i}.example/", page)
        for i, page in enumerate(cases)
    ]
    assert_same_rows(
        _extract(spark, [*rows, (None, "no url", "x")]),
        [*enumerate(cases.values()), (None, "x")],
    )
    assert _extract(spark, []).isEmpty()


def test_keeps_article_shared_by_all_pages_of_host(spark):
    text = " ".join(generate_words(1, 80))
    rows = [
        (
            i,
            "http://mirror.example/",
            f"<div class=ad>Advert {i}</div><article><p>{text}</article>",
        )
        for i in range(30)
    ]
    assert_same_rows(_extract(spark, rows), [(i, text) for i in range(30)])


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<script ",
        "</div>",
        "<p><b>",
        "<a b=c='",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    PageParser().read(piece * 100_000)
    assert time.process_time() - start_time < 5
