"""Extract the main text of web pages by removing each site's template.

A template is the set of element subtrees that recur across a host's pages (Gibson, Punera and Tomkins, WWW 2005). Menus
and adverts whose text varies between pages are detected by their skeleton of tags and classes.

Pages are parsed once, without a shuffle. Only digests are aggregated, and only extracted text is stored.
"""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, let, literal, project, aggregate_by
from rxassay.llm.page_blocks import BLOCKS_TYPE, GUESSED, INSET, OUTSIDE, page_blocks
from rxassay.llm.rows import apply_text_udf
from rxassay.llm.urls import url_host
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import stored_table

_DIGESTS = (
    "concat(blocks.element, blocks.box, array_distinct(array_compact(blocks.skeleton)))"
)


def _detect_site_templates(
    parsed: DataFrame,
    min_pages: int,
    min_ratio: float,
    min_content_ratio: float,
    min_inferred_ratio: float,
) -> DataFrame:
    """Return the ``template`` digests for each ``host``.

    Each digest must appear on a minimum fraction of the host's pages, so the list's length is bounded by the average
    number of digests per page divided by that fraction.
    """
    box_regions = f"transform(blocks.standing, standing -> if(standing = {INSET}, {GUESSED}, standing))"
    pages = project(
        parsed.where("host != '' AND size(blocks) > 0"),
        "host",
        story=f"xxhash64(filter(blocks, block -> block.standing != {OUTSIDE} AND NOT block.is_marked).element)",
        subtrees=f"arrays_zip({_DIGESTS}, concat(blocks.standing, {box_regions}))",
    )
    occurrences = project(
        pages, "host", "story", "inline(subtrees) AS (digest, standing)"
    )
    page_digests = aggregate_by(
        occurrences,
        ["host", "story", "digest"],
        standing=f"coalesce(max(standing), {OUTSIDE})",
    )
    digest_stats = aggregate_by(
        page_digests,
        ["host", "digest"],
        pages="count(*)",
        in_story=f"2 * count_if(standing > {OUTSIDE}) > count(*)",
        is_declared=f"2 * count_if(standing > {GUESSED}) > count(*)",
    )
    host_totals = Lookup(
        aggregate_by(pages, ["host"], host_pages="count(DISTINCT story)"), "host"
    )
    threshold = f"if(is_declared, {literal(min_content_ratio)}, if(in_story, {literal(min_inferred_ratio)}, {literal(min_ratio)}))"
    recurring = host_totals.join(digest_stats.where(f"pages >= {min_pages}")).where(
        f"pages / host_pages >= {threshold}"
    )
    return aggregate_by(recurring, ["host"], template="collect_list(digest)")


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_ratio: float = 0.002,
    min_content_ratio: float = 0.9,
    use_markup: bool = True,
    min_inferred_ratio: float = 0.05,
) -> DataFrame:
    """Return each page's ``text`` with its site's template removed, given rows of ``page_id``, ``url`` and ``html``.

    A subtree is removed if it appears on at least ``min_pages`` pages and ``min_ratio`` of its host's pages. That ratio
    is low because menus and adverts vary within a site. Inside ``article`` or ``main``, ``min_content_ratio`` applies
    instead, because articles do repeat sentences. ``min_inferred_ratio`` applies to whole sidebars inside those
    elements, and to the body text of pages that don't declare their main content. A subtree is classified by the region
    it occupies on most of its pages. Duplicate articles count as one page, so they aren't mistaken for a template.

    Outside the main content, a container is also removed if its skeleton recurs. Recurrence can't be detected on hosts
    with few pages, so ``use_markup`` also removes any remaining blocks marked up as menus, adverts, comments and so on.

    The result has ``page_id``, ``url``, ``text`` (one line per block), ``n_chars``, and the number of blocks removed as
    ``template_blocks`` or, failing that, as ``marked_blocks``. Other input columns are ignored. Null or empty HTML
    gives empty text, pages without a host have no template, duplicate rows are preserved, and pages are never
    truncated. Empty input gives empty output.
    """
    pages_with_host = project(pages, "page_id", "url", "html", host=url_host("url"))
    parsed = stored_table(
        apply_text_udf(
            pages_with_host, "html", page_blocks, f"blocks {BLOCKS_TYPE}"
        ).drop("html")
    )
    templates = Lookup(
        _detect_site_templates(
            parsed, min_pages, min_ratio, min_content_ratio, min_inferred_ratio
        ),
        "host",
    )
    matched_digests = f"array_intersect({_DIGESTS}, coalesce(template, array()))"
    non_template_blocks = "filter(blocks, block -> arrays_overlap(found, array(block.element, block.box, block.skeleton)) IS NOT TRUE)"
    cleaned = with_columns(
        templates.join(parsed, "left"),
        own=let("found", matched_digests, non_template_blocks),
    )
    filtered = with_columns(
        cleaned,
        kept="filter(own, block -> NOT block.is_marked)" if use_markup else "own",
    )
    return project(
        with_columns(filtered, text=r"array_join(kept.text, '\n')"),
        "page_id",
        "url",
        "text",
        n_chars="bigint(length(text))",
        template_blocks="size(blocks) - size(own)",
        marked_blocks="size(own) - size(kept)",
    )
