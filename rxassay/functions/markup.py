"""Python helpers that run on executors: lenient HTML parsing and URL resolution."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from xml.etree.ElementTree import Element, TreeBuilder

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Matches a comment, a tag (slash, name and attributes) or another declaration. Each may be truncated at end of input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Raw text elements, mapped to the pattern that marks the end of their content.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe")
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Scheme, authority, path, query and fragment, with their delimiters (RFC 3986, appendix B).
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Numeric references are truncated to eight digits, which is already out of range; thousands of digits would raise.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("start", tag, attribute text)``, ``("end", tag, "")`` and ``("text", "", decoded text)`` tokens.

    Comments, declarations and the content of raw text elements such as scripts are skipped. Malformed markup never
    raises, and tokenization continues after it.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield "text", "", _decode_char_refs(html[pos : match.start()])
        slash, name, attr_text = match.groups("")
        pos, tag = match.end(), name.lower()
        if tag and not slash:
            yield "start", tag, attr_text
        if (
            slash
            or tag in VOID_TAGS
            or attr_text == "/"
            or attr_text.endswith((" /", '"/', "'/"))
        ):
            yield "end", tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    if pos < len(html):
        yield "text", "", _decode_char_refs(html[pos:])


def attributes(text: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _decode_char_refs("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }


def parse_page(html: str) -> Element:
    """Parse HTML into an element tree. An end tag also closes open descendants; unmatched end tags are ignored."""
    builder = TreeBuilder()
    open_tags = []
    open_counts = Counter()
    for token_type, tag, content in (
        ("start", "#page", ""),
        *tokenize_html(html),
        ("end", "#page", ""),
    ):
        if token_type == "text":
            builder.data(content)
        elif token_type == "start":
            builder.start(tag, attributes(content))
            open_tags.append(tag)
            open_counts[tag] += 1
        elif tag_depth := open_counts[tag]:
            while open_counts[tag] == tag_depth:
                open_counts[builder.end(open_tags.pop()).tag] -= 1
    return builder.close()


def select(
    root: Element | None, tag: str, css_class: str | None = None, exact: bool = False
) -> Iterator[Element]:
    """Yield elements in ``root`` by tag and optional CSS class. If ``exact``, the whole class attribute must match."""
    for element in root.iter(tag) if root is not None else ():
        classes = element.get("class", "")
        if css_class is None or (
            classes == css_class if exact else css_class in classes.split()
        ):
            yield element


def first(
    root: Element, tag: str, css_class: str | None = None, exact: bool = False
) -> Element | None:
    return next(select(root, tag, css_class, exact), None)


def hrefs(root: Element | None, css_class: str | None = None) -> list[str]:
    return [
        href for anchor in select(root, "a", css_class) if (href := anchor.get("href"))
    ]


def get_element_text(element: Element | None) -> str | None:
    return None if element is None else " ".join("".join(element.itertext()).split())


def find_link_by_label(root: Element | None, label: str) -> Element | None:
    """Return the first link in ``root`` that is a following sibling of a ``<b>`` element with the text ``label``."""
    following_siblings = set()
    for parent in select(root, "*"):
        children = iter(parent)
        if any(
            child.tag == "b" and get_element_text(child) == label for child in children
        ):
            following_siblings.update(children)
    return next(
        (anchor for anchor in select(root, "a") if anchor in following_siblings), None
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    output_segments = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    return root + "/".join(output_segments + [""] * (segments[-1] in (".", "..")))


def resolve(base_url: str, href: str) -> str:
    """Resolve a link to an absolute URL per RFC 3986. ``urljoin`` keeps some dot segments and drops empty segments."""
    base_scheme, base_authority, base_path, base_query, _ = _URL_PATTERN.match(
        base_url
    ).groups("")
    scheme, authority, path, query, fragment = _URL_PATTERN.match(href).groups("")
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return (
                base_scheme + authority + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or "/" * bool(authority)
            ) + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )
