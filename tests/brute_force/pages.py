"""Reference implementations of the jobs that process stored pages, using a regex-based HTML parser."""

import html
import re
from collections import deque
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import urljoin, urlsplit

from tests.brute_force import values as v


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    parent: "Node | None" = None
    content: list = field(default_factory=list)

    def walk(self, tag=None, css_class=None):
        for child in self.content:
            if isinstance(child, Node):
                if tag in (None, child.tag) and (
                    css_class is None
                    or css_class in child.attributes.get("class", "").split()
                ):
                    yield child
                yield from child.walk(tag, css_class)

    def first(self, tag=None, css_class=None):
        return next(self.walk(tag, css_class), EMPTY_NODE)

    def hrefs(self, css_class=None):
        return [
            link.attributes["href"]
            for link in self.walk("a", css_class)
            if link.attributes.get("href")
        ]

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.content
        )

    def text(self):
        return None if self is EMPTY_NODE else v.collapse_whitespace(self.raw_text())


EMPTY_NODE = Node("")


def parse_html(markup):
    root = current = Node("")
    for token in re.split(
        r"(</?[A-Za-z!][^>]*>)",
        re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", markup),
    ):
        tag_match = re.fullmatch(r"(?s)<(/?)([!\w]+)(.*)>", token)
        if not tag_match:
            current.content.append(html.unescape(token))
        elif tag_match[1]:
            open_node = current
            while open_node and open_node.tag != tag_match[2].lower():
                open_node = open_node.parent
            current = open_node.parent if open_node else current
        else:
            attr_matches = re.findall(
                r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", tag_match[3]
            )
            current.content.append(
                Node(
                    tag_match[2].lower(),
                    {
                        name.lower(): html.unescape("".join(value_groups))
                        for name, *value_groups in attr_matches
                    },
                    current,
                )
            )
            current = (
                current
                if tag_match[2].lower() in ("br", "img", "!doctype")
                else current.content[-1]
            )
    return root


def _resolve_url(base, href):
    parts = urlsplit(urljoin(base, href))
    return parts._replace(
        path=urlsplit(urljoin("http://host", parts.path)).path
    ).geturl()


def _get_valid_pages(data):
    return [
        row
        for row in data["site_pages"]
        if row["http_status"] == 200 and row["page_html"] is not None
    ]


@cache
def _pages(data):
    return {
        row["page_url"]: parse_html(row["page_html"]) for row in _get_valid_pages(data)
    }


def _facts(page):
    def get_link_text_after(label):
        for link in page.first(None, "drug-subtitle").walk("a"):
            preceding_siblings = link.parent.content[: link.parent.content.index(link)]
            if any(
                isinstance(node, Node) and node.tag == "b" and node.text() == label
                for node in preceding_siblings
            ):
                return link.text()
        return None

    return (
        page.first("h1").text(),
        get_link_text_after("Generic name:"),
        get_link_text_after("Drug class:"),
    )


def collect_index_links(data):
    pages = _pages(data)
    for start_url in (url for url in pages if url.endswith("/start.html")):
        links = [
            (1, _resolve_url(start_url, href))
            for href in pages[start_url]
            .first("nav", "ddc-paging")
            .hrefs("ddc-paging-item")
        ]
        for _, url in list(links):
            navs = (
                nav
                for nav in pages.get(url, EMPTY_NODE).walk("nav")
                if nav.attributes.get("class") == "ddc-paging ddc-mgb-2"
            )
            links += [
                (2, _resolve_url(start_url, href))
                for href in next(navs, EMPTY_NODE).hrefs("ddc-paging-item")
            ]
        yield from (
            (start_url, link_num, *link) for link_num, link in enumerate(links, start=1)
        )


def collect_detail_links(data):
    for start_url, link_num, _, url in collect_index_links(data):
        hrefs = (
            _pages(data).get(url, EMPTY_NODE).first("ul", "ddc-list-column-2").hrefs()
        )
        yield from (
            (start_url, link_num, item_num, "{}://{}".format(*urlsplit(url)) + href)
            for item_num, href in enumerate(hrefs, start=1)
        )


def build_drug_dictionary(data):
    return [
        (*link, *_facts(_pages(data)[link[-1]]))
        for link in collect_detail_links(data)
        if link[-1] in _pages(data)
    ]


def stream_page_records(data):
    return [
        (row["fetch_id"], row["page_url"], *_facts(parse_html(row["page_html"])))
        for row in _get_valid_pages(data)
        if "/med/" in row["page_url"]
    ]


def merge_dictionary(data):
    def coalesce_by_name(records):
        groups = v.group_by(records, lambda record: v.normalize_case(record[0]))
        return {
            key: [
                next((x for x in column if x is not None), None)
                for column in zip(*rows)
            ]
            for key, rows in groups.items()
            if key
        }

    existing = coalesce_by_name(
        tuple(row.values())[1:] for row in data["drug_dictionary"]
    )
    incoming = coalesce_by_name(
        record[4:]
        for record in sorted(build_drug_dictionary(data), key=lambda record: record[:3])
    )
    for key, (name, *attributes) in (incoming | existing).items():
        merged = [
            old if new is None else new
            for old, new in zip(attributes, incoming.get(key, [None] * 3)[1:])
        ]
        yield key, name, *merged, (
            "inserted"
            if key not in existing
            else "unchanged" if merged == attributes else "updated"
        )


def crawl_depths(data):
    pages = _pages(data)
    depths = {url: 0 for url in pages if url.endswith("/start.html")}
    queue = deque(depths)
    while queue:
        url = queue.popleft()
        for target in (
            _resolve_url(url, href).partition("#")[0] for href in pages[url].hrefs()
        ):
            if target in pages and target not in depths:
                depths[target] = depths[url] + 1
                queue.append(target)
    return [(url, depths.get(url)) for url in pages]


def extract_detail_records(data, detail_urls):
    for url_num, url in enumerate(detail_urls, start=1):
        page = _pages(data).get(url)
        yield url_num, url, *(
            ("failed", None, None, None)
            if page is None
            else ("extracted", *_facts(page))
        )


def extract_detail_urls(data, index_urls):
    for url in index_urls:
        for href in (
            _pages(data).get(url, EMPTY_NODE).first("ul", "ddc-list-column-2").hrefs()
        ):
            yield v.strip("{}://{}".format(*urlsplit(url)) + href)
