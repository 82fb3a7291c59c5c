"""Test the HTML parsing and URL resolution helpers."""

import pytest

from rxassay.functions.markup import first, hrefs, parse_page, resolve, get_element_text


@pytest.mark.parametrize(
    "href, expected",
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("//g/x/../y", "http://g/y"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("g?", "http://a/b/c/g?"),
        ("g//h", "http://a/b/c/g//h"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("/./g..", "http://a/g.."),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
    ],
)
def test_links_resolve_per_rfc_3986(href, expected):
    assert resolve("http://a/b/c/d;p?q", href) == expected


def test_parses_thousands_of_unclosed_list_items():
    page = parse_page(
        "<ul>" + "<li><a href=x>name</a>" * 20_000 + "</ul><a href=outside>"
    )
    assert hrefs(first(page, "ul")) == ["x"] * 20_000


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    "damage",
    [
        "</div></html>",
        "<![oops[",
        "<!-- open",
        "<a href='",
        "&#99999999999;",
        "<script>",
    ],
)
def test_parses_heading_before_malformed_markup(damage):
    assert (
        get_element_text(first(parse_page(f"</p><H1>a<br/>b <i>c</H1>{damage}"), "h1"))
        == "ab c"
    )


@pytest.mark.parametrize(
    "damage",
    ["<![foo[ x ]]>", "<!>", "</ 1>", "<?odd>", "&#" + "9" * 5000 + ";"],
    ids=len,
)
def test_parses_heading_and_links_after_malformed_markup(damage):
    page = parse_page(
        f"{damage}<h1>X</h1><a href=/a/>a</a><A HREF='b&amp;c' href=ignored>b</a>"
    )
    assert (get_element_text(first(page, "h1")), hrefs(page)) == ("X", ["/a/", "b&c"])
