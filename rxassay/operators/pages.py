"""Build the drug name dictionary from crawled pages of medicine websites."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxassay.functions.markup import (
    first,
    hrefs,
    find_link_by_label,
    parse_page,
    resolve,
    get_element_text,
)
from rxassay.functions.sql import (
    with_columns,
    literal,
    matches,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.functions.text import normalize_for_matching
from rxassay.operators.graphs import compute_link_depths
from rxassay.operators.skew import Lookup, last_per_key, with_row_number
from rxassay.sources.scratch import TempTables, checkpoint, measured_checkpoint

FACT_FIELDS = ("generic_name", "drug_class")
DRUG_FIELDS = ("drug_name", *FACT_FIELDS)

_LINK_FIELDS = ("index_hrefs", "subindex_hrefs", "entry_hrefs")
_RECORD_DDL = ", ".join(f"{name} string" for name in DRUG_FIELDS)
_LINKS_DDL = ", ".join(f"{name} array<string>" for name in _LINK_FIELDS)
_ORIGIN_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
_IS_USABLE = "http_status = 200 AND page_html IS NOT NULL"


@dataclass(frozen=True)
class SiteLayout:
    """URL fragments, CSS classes and labels that locate a site's index links and drug attributes."""

    start_suffix: str = "/start.html"
    detail_marker: str = "/med/"
    index_nav: str = "ddc-paging"
    subindex_nav: str = "ddc-paging ddc-mgb-2"
    index_link: str = "ddc-paging-item"
    entry_list: str = "ddc-list-column-2"
    subtitle: str = "drug-subtitle"
    generic_label: str = "Generic name:"
    class_label: str = "Drug class:"


DEFAULT_LAYOUT = SiteLayout()


def _extract_page_fields(layout: SiteLayout, html: str) -> dict:
    page = parse_page(html)
    subtitle = first(page, "*", layout.subtitle)
    entry_list = first(page, "ul", layout.entry_list)
    return {
        "index_hrefs": hrefs(first(page, "nav", layout.index_nav), layout.index_link),
        "subindex_hrefs": hrefs(
            first(page, "nav", layout.subindex_nav, exact=True), layout.index_link
        ),
        "entry_hrefs": None if entry_list is None else hrefs(entry_list),
        "drug_name": get_element_text(first(page, "h1")),
        "generic_name": get_element_text(
            find_link_by_label(subtitle, layout.generic_label)
        ),
        "drug_class": get_element_text(
            find_link_by_label(subtitle, layout.class_label)
        ),
    }


def _extract_link_targets(html: str, url: str) -> dict:
    return {
        "targets": sorted(
            {resolve(url, href).partition("#")[0] for href in hrefs(parse_page(html))}
        )
    }


def _resolve_link_url(href: str, base: str) -> dict:
    return {"link_url": resolve(base, href)}


def _with_udf_fields(
    df: DataFrame, func: Callable[..., dict], schema_ddl: str, *arg_exprs: str
) -> DataFrame:
    """Run ``func`` as an Arrow UDF and add its fields as columns. They are null where the first argument is null."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [{} if row[0] is None else func(*row) for row in rows], arrow_type
        )

    result_df = df.withColumn(
        "_fields", arrow_udf(process_batch, schema)(*map(expr, arg_exprs))
    )
    return project(result_df, "* EXCEPT (_fields)", "_fields.*")


def _with_link_url(links_df: DataFrame) -> DataFrame:
    """Resolve each ``href`` to ``link_url``. Only relative links and those with dot segments need the Python UDF."""
    plain_url_expr = f"""CASE
        WHEN contains(href, '/.') THEN NULL
        WHEN {matches("href", _ORIGIN_PATTERN)} THEN href
        WHEN {matches("href", "^/(?!/)")} THEN concat(nullif({_url_origin_expr("start_url")}, ''), href)
    END"""
    unresolved_href_expr = "if(plain_url IS NULL, href, NULL)"
    resolved_df = _with_udf_fields(
        with_columns(links_df, plain_url=plain_url_expr),
        _resolve_link_url,
        "link_url string",
        unresolved_href_expr,
        "start_url",
    )
    return with_columns(resolved_df, link_url="coalesce(plain_url, link_url)").drop(
        "plain_url"
    )


def _url_origin_expr(url: str) -> str:
    return f"regexp_extract({url}, {literal(_ORIGIN_PATTERN)}, 0)"


def _index_page_prefilter(layout: SiteLayout) -> str:
    class_predicates = [
        f"contains(page_html, {literal(css_class)})"
        for css_class in (layout.index_link, layout.entry_list)
    ]
    has_entity_in_class = matches("page_html", r"(?i)class\s*=[^<]*&#")
    return " OR ".join([*class_predicates, has_entity_in_class])


def extract_page_records(
    fetches_df: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one drug record per successful fetch of a detail page. Stateless, so it supports streaming input."""
    detail_pages_df = fetches_df.where(
        f"{_IS_USABLE} AND contains(page_url, {literal(layout.detail_marker)})"
    )
    records_df = _with_udf_fields(
        detail_pages_df, partial(_extract_page_fields, layout), _RECORD_DDL, "page_html"
    )
    return project(records_df, "fetch_id", "page_url", *DRUG_FIELDS)


class Sites:
    """Crawled sites, using the latest successful fetch of each URL.

    Pages are parsed in their source partitions, and only when needed: superseded fetches and detail pages that no
    index lists are skipped. Only the extracted links and drug attributes are shuffled and joined.
    """

    def __init__(self, fetches_df: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT):
        self._layout = layout
        self._fetches = project(
            fetches_df.where(_IS_USABLE), "page_url", "fetch_id", "page_html"
        )
        self._latest = Lookup(
            aggregate_by(self._fetches, ["page_url"], fetch_id="max(fetch_id)"),
            "page_url",
        )

    @cached_property
    def _pages(self) -> Lookup:
        """Links extracted from candidate index pages, keyed by ``page_url``."""
        candidates_df = self._fetches.where(
            _index_page_prefilter(self._layout)
        ).withColumnRenamed("fetch_id", "own_id")
        latest_df = self._latest.join(candidates_df).where("own_id = fetch_id")
        parsed_df = _with_udf_fields(
            latest_df,
            partial(_extract_page_fields, self._layout),
            _LINKS_DDL,
            "page_html",
        )
        return Lookup(project(parsed_df, "page_url", *_LINK_FIELDS), "page_url")

    def _visit(self, links_df: DataFrame, url: str, how: str = "inner") -> DataFrame:
        return self._pages.join(with_columns(links_df, page_url=url), how)

    def index_links(self) -> DataFrame:
        """Return two levels of index links per start page, including duplicates, with a breadth-first ``link_no``."""
        start_pages_df = self._pages.table.where(
            f"endswith(page_url, {literal(self._layout.start_suffix)})"
        )
        top_links_df = project(
            start_pages_df,
            "posexplode(index_hrefs) AS (at, href)",
            start_url="page_url",
            tops="size(index_hrefs)",
        )
        # Each window partition holds the links of one page, so it is bounded by the page size.
        child_offset_expr = """sum(array_size(subindex_hrefs))
            OVER (PARTITION BY start_url ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        parents_df = with_columns(
            self._visit(_with_link_url(top_links_df), "link_url", "left"),
            earlier=child_offset_expr,
        )
        parent_struct = named_struct(link_no="at + 1L", link_level="1", href="href")
        child_struct = named_struct(
            link_no="tops + coalesce(earlier, 0) + place + 1",
            link_level="2",
            href="child",
        )
        links_expr = f"concat(array({parent_struct}), transform(coalesce(subindex_hrefs, array()), (child, place) -> {child_struct}))"
        return _with_link_url(
            project(parents_df, "start_url", f"inline({links_expr})")
        ).drop("href")

    def detail_links(self, index_links_df: DataFrame) -> DataFrame:
        """Return the detail links listed on each index page, numbered by ``item_no``."""
        pages_df = self._visit(index_links_df, "link_url")
        return project(
            project(pages_df, "*", "posexplode(entry_hrefs) AS (at, href)"),
            "start_url",
            "link_no",
            item_no="at + 1L",
            detail_url=f"concat({_url_origin_expr('link_url')}, href)",
        )

    def unusable_index_pages(self, index_links_df: DataFrame) -> DataFrame:
        """Return the index URLs with no successful fetch or no entry list, with the reason in ``problem``."""
        pages_df = self._visit(
            project(index_links_df, "link_url").distinct(), "link_url", "left"
        )
        problem_expr = "if(fetch_id IS NULL, 'no successful fetch', 'no entry list')"
        return project(
            self._latest.join(pages_df.where("entry_hrefs IS NULL"), "left"),
            "page_url",
            problem=problem_expr,
        )

    def failed_pages(self, detail_links_df: DataFrame) -> DataFrame:
        """Return the listed detail URLs that have no successful fetch."""
        return self._latest.join(
            project(detail_links_df, page_url="detail_url"), "anti"
        ).distinct()

    def _with_fetch_id(self, detail_links_df: DataFrame) -> DataFrame:
        return self._latest.join(
            with_columns(detail_links_df, page_url="detail_url")
        ).drop("page_url")

    def _with_html(self, fetch_ids_df: DataFrame) -> DataFrame:
        return Lookup(fetch_ids_df.distinct(), "fetch_id").join(
            self._fetches.drop("page_url")
        )

    def _facts(self, pages_df: DataFrame) -> DataFrame:
        parsed_df = _with_udf_fields(
            pages_df,
            partial(_extract_page_fields, self._layout),
            _RECORD_DDL,
            "page_html",
        )
        return project(parsed_df, "fetch_id", *DRUG_FIELDS)

    def drug_records(self, detail_links_df: DataFrame) -> DataFrame:
        """Add ``DRUG_FIELDS`` to each successfully fetched ``detail_url``. Fields missing from the page are null."""
        links_df = checkpoint(self._with_fetch_id(detail_links_df))
        drug_lookup = Lookup(
            self._facts(self._with_html(project(links_df, "fetch_id"))), "fetch_id"
        )
        return drug_lookup.join(links_df).drop("fetch_id")

    def record_batches(
        self, detail_links_df: DataFrame, batch_expr: str
    ) -> Iterator[DataFrame]:
        """Yield ``drug_records`` for each value of the integer ``batch_expr``, so batches can be saved incrementally.

        With multiple batches, links and pages are first written partitioned by batch, so each reads only its own data.
        """
        batched_df = with_columns(
            self._with_fetch_id(detail_links_df), batch=batch_expr
        )
        links_df, metrics = measured_checkpoint(
            batched_df, batches="concat_ws(' ', collect_set(string(batch)))"
        )
        batch_ids = sorted(map(int, metrics["batches"].split()))
        pages_df = self._with_html(project(links_df, "fetch_id", "batch"))
        with TempTables(links_df.sparkSession) as temp_tables:
            if len(batch_ids) > 1:
                links_df, pages_df = (
                    temp_tables.stored(df.hint("rebalance", "batch"), "batch")
                    for df in (links_df, pages_df)
                )
            for batch_filter in (f"batch = {batch_id}" for batch_id in batch_ids):
                yield links_df.where(batch_filter).join(
                    self._facts(pages_df.where(batch_filter)), "fetch_id"
                ).drop("fetch_id", "batch")


def compute_crawl_depths(
    fetches_df: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each stored page's shortest link distance from a start page, or null if it is unreachable."""
    outlinks_df = _with_udf_fields(
        fetches_df.where(_IS_USABLE),
        _extract_link_targets,
        "targets array<string>",
        "page_html",
        "page_url",
    )
    pages_df = last_per_key(
        project(outlinks_df, "fetch_id", "targets", node="page_url"),
        ["node"],
        "fetch_id",
    )
    depths_df = compute_link_depths(
        pages_df.drop("fetch_id"), f"endswith(node, {literal(layout.start_suffix)})"
    )
    return depths_df.withColumnRenamed("node", "page_url")


def merge_dictionary(saved_df: DataFrame, extracted_df: DataFrame) -> DataFrame:
    """Upsert extracted records into the dictionary by normalized name, recording each entry's ``action``.

    Saved spellings are preserved, and new non-null attributes overwrite saved ones. Entries are renumbered with the
    saved ones first and in their original order, so they still win ties in matching.
    """
    old_df = project(saved_df, *DRUG_FIELDS, "entry_no", side="'saved'")
    new_df = project(
        extracted_df, *DRUG_FIELDS, "start_url", "link_no", "item_no", side="'new'"
    )
    records_df = with_columns(
        old_df.unionByName(new_df, allowMissingColumns=True),
        name_key=normalize_for_matching("drug_name"),
        place="struct(entry_no, start_url, link_no, item_no)",
    )
    first_value_aggs = {
        f"{side}_{field}": f"min_by({field}, place) FILTER (WHERE side = '{side}' AND {field} IS NOT NULL)"
        for side in ("saved", "new")
        for field in DRUG_FIELDS
    }
    is_changed = " OR ".join(
        f"(new_{field} IS NOT NULL AND NOT new_{field} <=> saved_{field})"
        for field in FACT_FIELDS
    )
    merged_df = project(
        aggregate_by(
            records_df.where("name_key != ''"),
            ["name_key"],
            **first_value_aggs,
            saved_no="min(entry_no)",
        ),
        "name_key",
        drug_name="coalesce(saved_drug_name, new_drug_name)",
        **{field: f"coalesce(new_{field}, saved_{field})" for field in FACT_FIELDS},
        action=f"CASE WHEN saved_no IS NULL THEN 'inserted' WHEN {is_changed} THEN 'updated' ELSE 'unchanged' END",
        place="struct(saved_no IS NULL, saved_no, name_key)",
    )
    return with_row_number(merged_df, "entry_no", ["place"]).drop("place")
