"""Tests for main text extraction by template removal."""

import html
import re
from collections import Counter

import pytest

from rxassay.llm.jobs import page_texts
from rxassay.llm.page_blocks import page_blocks
from rxassay.llm.templates import extract_main_text
from rxassay.sources.tables import load
from tests.llm.corpus import make_documents_df, make_sentence, with_conflicting_columns

PAGE_DDL = "page_id bigint, url string, html string"
MENU = "<div><ul><li>Home<li>Contact</ul></div>"


def make_unmarked_page(story, extra_html=""):
    """Build a page with no markup hints that distinguish the template from the content."""
    return f"<body>{MENU}<div><h2>Title {story}</h2><p>{make_sentence(story)}</p>{extra_html}</div>All rights reserved</body>"


def story_text(story):
    return f"Title {story}\n{make_sentence(story)}"


def kept(page):
    return [text for text, *_, is_marked in page_blocks(page) if not is_marked]


@pytest.fixture(scope="module")
def extracted(spark):
    def make_article(i):
        frequent_paragraph = "<p>A saying.</p>" * (i < 7)
        return f"<article><h1>Story {i}</h1>{frequent_paragraph}<div><p>Follow us</p></div><p>Always here.</p></article>"

    def make_promo_article(i):
        promo = "<div><p>Get our app</p></div>" * (i % 2)
        return f"<article><h1>Title {i}</h1><div><p>{make_sentence(i)}</p></div>{promo}</article>"

    rows = [
        *((i, f"https://Big.example/{i}", make_unmarked_page(i)) for i in range(8)),
        *(
            (100 + i, f"https://big.example/copy/{i}", make_unmarked_page("copied"))
            for i in range(40)
        ),
        (200, "https://small.example/", make_unmarked_page("lone")),
        *((300 + i, f"http://news.example/{i}", make_article(i)) for i in range(10)),
        *(
            (
                500 + i,
                "http://ads.example/",
                f"<div>Offer {i % 5}</div>{make_unmarked_page(i)}",
            )
            for i in range(20)
        ),
        *(
            (
                600 + i,
                "http://plain.example/",
                make_unmarked_page(i, "<p>We moved.</p>" * (i % 2)),
            )
            for i in range(20)
        ),
        *((700 + i, "http://boxed.example/", make_promo_article(i)) for i in range(20)),
        *(
            (
                800 + i,
                "http://rare.example/",
                "<div>On sale</div>" * (i < 5) + make_unmarked_page(i),
            )
            for i in range(150)
        ),
        (999, "http://rare.example/", "<div>On sale</div>"),
        (400, "https://big.example/none", None),
        (401, None, "<p>No address</p>"),
        (None, "https://big.example/empty", ""),
        *[
            (
                402,
                "https://big.example/long",
                make_unmarked_page("long", "<div>deep" * 20_000),
            )
        ]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        make_documents_df(spark, rows, PAGE_DDL), "text", "blocks", "template"
    )
    result = extract_main_text(pages_df).collect()
    assert len(result) == len(rows)
    return {row.page_id: row for row in result}


def test_removes_recurring_subtrees_without_markup_hints(extracted):
    assert [extracted[i].text for i in range(8)] == [story_text(i) for i in range(8)]
    assert (extracted[0].template_blocks, extracted[0].marked_blocks) == (3, 0)


def test_removes_rotating_template_blocks(extracted):
    assert [extracted[500 + i].text for i in range(20)] == [
        story_text(i) for i in range(20)
    ]


def test_keeps_story_duplicated_on_most_pages_of_a_host(extracted):
    assert extracted[120].text == story_text("copied")


def test_templates_are_detected_per_host(extracted):
    assert (
        extracted[200].text
        == f"Home\nContact\n{story_text('lone')}\nAll rights reserved"
    )


def test_keeps_frequent_article_paragraph_but_removes_constant_one(extracted):
    assert (extracted[300].text, extracted[309].text) == (
        "Story 0\nA saying.",
        "Story 9",
    )


def test_removes_unmarked_paragraph_on_half_of_pages(extracted):
    assert [extracted[600 + i].text for i in range(20)] == [
        story_text(i) for i in range(20)
    ]


def test_removes_unmarked_container_in_half_of_articles(extracted):
    assert [extracted[700 + i].text for i in range(20)] == [
        story_text(i) for i in range(20)
    ]


def test_removes_container_even_if_it_is_the_only_content_of_another_page(extracted):
    assert [extracted[800 + i].text for i in range(150)] == [
        story_text(i) for i in range(150)
    ]


def test_handles_null_empty_and_deeply_nested_pages(extracted):
    texts = [
        (extracted[page_id].text, extracted[page_id].n_chars)
        for page_id in (400, None, 401)
    ]
    assert texts == [("", 0), ("", 0), ("No address", 10)]
    assert extracted[402].text.count("deep") == 20_000


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGE_DDL)).collect() == []


# The malformed markup is synthetic.
@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;amp; <b>b</b>c\n\t&nbsp;d &#x1F600;<p>e<br>f",
            ["a &amp; bc d 😀", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c --><p>1 < 2",
            ["1 < 2"],
        ),
        (
            "<![odd[ x ]]><p title='>'>after</p></div>&#" + "9" * 5000 + ";",
            ["after", "\ufffd"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>story</p><aside>a</aside><form>f</form>",
            ["story"],
        ),
        (
            "<div>teaser</div><article><header><h1>T</h1></header><p>s<footer>f</footer></article>",
            ["T", "s"],
        ),
        (
            "<div class='with-sidebar'><main><h1>T</h1><div id=comments><article>c</article></div></main></div>",
            ["T"],
        ),
        (
            "<form><h1>T</h1><p>all in a form</p><div class='ad-slot'>buy</div></form>",
            ["T", "all in a form"],
        ),
        (
            "<p>seen<span hidden>not</span><button>no</button><div style='display: none'><p>not</div>",
            ["seen"],
        ),
        (
            "<div class='has-sidebar'><h2>T</h2><p>story</div><p>c</p>",
            ["T", "story", "c"],
        ),
        (
            "<h1>T</h1><div class='sidebar-left'><p>whole story<div class=sidebar>s</div></div>",
            ["T", "whole story"],
        ),
        (
            "<form><article><h2>T</h2><p>the whole story</article></form><nav>n</nav>",
            ["T", "the whole story"],
        ),
        (
            "<h2>T</h2><p>s</p><div id=comments><h3>Comments</h3><p>far longer than the story</div>",
            ["T", "s"],
        ),
        (
            "<article><h1>T</h1><div id=related-work>a</div><div class='related-posts'>b</div></article>",
            ["T", "a"],
        ),
        (
            "<h1>T</h1><section id=social-history>a</section><div class=social-wall>b</div>",
            ["T", "a"],
        ),
        (
            "<p>a <span class=ad>BUY NOW</span> b<pre><span class=comment># c</span></pre>",
            ["a b", "# c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl>",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parses_markup_like_a_browser(page, expected):
    assert kept(page) == expected


@pytest.mark.parametrize("min_pages", [4, 10**9])
def test_frequency_only_removal_matches_reference_counts(spark, min_pages):
    """Each page has a list inside its story, plus sibling containers whose text is unique."""
    containers_by_page = {
        i: [class_id for class_id in range(1, 9) if i // 2 % class_id == 0]
        for i in range(40)
    }
    counts = Counter(
        (i % 2, class_id)
        for i, class_ids in containers_by_page.items()
        for class_id in class_ids
    )
    rows, expected = [], {}
    for i, class_ids in containers_by_page.items():
        siblings = "".join(
            f"<div class=k{class_id}>box {i} {class_id}</div>" for class_id in class_ids
        )
        story = f"<div><p>{make_sentence(i)}<ul><li>item {i}</ul></div>"
        rows.append((i, f"http://site{i % 2}.example/", story + siblings))
        rare_texts = (
            f"box {i} {class_id}"
            for class_id in class_ids
            if counts[i % 2, class_id] < min_pages
        )
        expected[i] = "\n".join([make_sentence(i), f"item {i}", *rare_texts])
    result = extract_main_text(
        make_documents_df(spark, rows, PAGE_DDL), min_pages, use_markup=False
    )
    assert dict(result.select("page_id", "text").collect()) == expected


def test_page_texts_job_returns_only_article_text(spark, data_root):
    def extract_article_text(page):
        inner = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner)
                ),
            )
        )

    data_dir = f"{data_root}/sf0.01"
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in load(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, data_dir).collect()
    } == expected
